"""Linked tool calls against hand-made chats; all calls, tools and results are made up for the test."""

from __future__ import annotations

import json
import random

import pytest

from farebox.llm.tool_calls import call_depths, link_tool_calls

CALLS = "conversation long, turn long, call_id string, name string, arguments string, after string"
RESULTS = "conversation long, turn long, call_id string, content string"
TOOLS = "name string, parameters array<struct<name: string, type: string, required: boolean>>"


@pytest.fixture(scope="module")
def linked(spark):
    calls = [
        (1, 9, "a", "search", '{"query": "x", "filter": {"b": [2, 1], "a": null}}', None),
        (1, 2, "b", "search", '{"filter":{"a":null,"b":[2,1]},"query":"x"}', "c"),
        (1, 5, "c", "search", '{"limit": "ten", "colour": 1}', "a"),
        (1, 1, "d", "nothing", "{}", "gone"),
        (2, 1, "a", "search", '{"query": "x"', "b"),
        (2, 2, "b", "search", "[1]", "a"),
        (2, 3, "e", "search", None, "b"),
        (3, 1, None, "search", '{"query": "é \\" 1"}', None),
        (None, 1, "a", "search", '{"query": "x"}', None),
        *((4, 100 - i, f"k{i}", "search", '{"query": "q"}', f"k{i - 1}" if i else None) for i in range(50)),
    ]
    results = [(1, 10, "a", "found"), (1, 11, "a", "again"), (1, 3, "b", None), (2, 9, "z", "for nobody"), *((4, 200, f"k{i}", str(i)) for i in range(50))]
    tools = [("search", [("query", "STRING", True), ("limit", "BIGINT", False), ("filter", "OBJECT<a: VOID, b: ARRAY<BIGINT>>", False)])]
    rows = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), spark.createDataFrame(tools, TOOLS)).collect()
    assert len(rows) == len(calls) + 1
    return {(r.conversation, r.call_id): r for r in rows}


def test_calls_come_after_those_whose_results_they_use(linked):
    assert [linked[1, c].position for c in "dacb"] == [0, 1, 2, 3]
    assert [linked[4, f"k{i}"].position for i in range(50)] == list(range(50))
    assert [linked[4, f"k{i}"].depth for i in range(50)] == list(range(50))


def test_problems(linked):
    assert linked[1, "a"].problems == [] and linked[4, "k7"].problems == []
    assert linked[1, "c"].problems == ["no_result", "missing:query", "unexpected:colour", "wrong_type:limit"]
    assert linked[1, "d"].problems == ["no_result", "unknown_tool"]
    assert linked[2, "a"].problems == ["no_result", "circular", "invalid_json"]
    assert linked[2, "b"].problems == ["no_result", "circular", "not_an_object"]
    assert linked[2, "e"].problems == ["no_result", "circular", "invalid_json"]
    assert linked[2, "z"].problems == ["no_call"] and linked[2, "z"].record is None
    assert linked[3, None].problems == ["no_result"] and linked[None, "a"].problems == ["no_result"]


def test_records_are_canonical(linked):
    one, other = (json.loads(linked[1, c].record) for c in "ab")
    assert list(one) == sorted(one) and one["result"] == "found"
    assert one["arguments"] == other["arguments"]
    assert json.loads(one["arguments"]) == {"filter": {"a": None, "b": [2, 1]}, "query": "x"}
    assert json.loads(json.loads(linked[3, None].record)["arguments"]) == {"query": 'é " 1'}


def test_empty_tables(spark):
    empty = [spark.createDataFrame([], s) for s in (CALLS, RESULTS, TOOLS)]
    assert link_tool_calls(*empty).count() == 0


def test_a_call_comes_after_all_whose_results_it_uses(spark):
    calls = [(1, 4, "a", "f", "{}", None), (1, 3, "b", "f", "{}", ["a"]), (1, 2, "c", "f", "{}", ["b"]), (1, 1, "d", "f", "{}", ["a", "c", "gone", None])]
    tools = spark.createDataFrame([("f", []), ("f", []), ("f", None)], TOOLS)
    rows = link_tool_calls(spark.createDataFrame(calls, CALLS.replace("after string", "after array<string>")), spark.createDataFrame([], RESULTS), tools).collect()
    assert [r.call_id for r in sorted(rows, key=lambda r: r.position)] == ["a", "b", "c", "d"]
    assert all(r.problems == ["no_result"] for r in rows)


def test_depths_equal_a_search_for_the_longest_way(spark):
    rng = random.Random(5)
    rows = []
    for conversation in range(40):  # some have circles, some calls name others twice or themselves
        for i in range(12):
            earlier = [str(rng.randrange(i)) for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))] if i else []
            if conversation % 4 == 0 and rng.random() < 0.1:
                earlier.append(str(rng.randrange(12)))
            rows.append((conversation, str(i), earlier))
    rows.append((0, "3", ["1"]))
    uses = {}
    for conversation, call, earlier in rows:
        uses.setdefault((conversation, call), set()).update(earlier)

    def depth(conversation, call, seen=()):
        if call in seen:
            return None
        before = [depth(conversation, other, (*seen, call)) for other in uses[conversation, call]]
        return None if None in before else max(before, default=-1) + 1

    found = call_depths(spark.createDataFrame(rows, "conversation long, call_id string, after array<string>")).collect()
    assert {(r.conversation, r.call_id): r.depth for r in found} == {key: depth(*key) for key in uses}
    assert any(r.depth is None for r in found) and max(r.depth or 0 for r in found) > 4
