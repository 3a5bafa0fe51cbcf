"""Tool calls of an invented chat."""

from __future__ import annotations

from tenderlens.llm.tool_calls import CALLS, linked_calls

MESSAGES = f"conversation_id long, position long, content string, tool_calls {CALLS}, tool_call_id string"
PARAMETERS = [("find", "text", "string", True), ("find", "limit", "integer", False)]


def linked(table, messages):
    rows = linked_calls(table(messages, MESSAGES), table(PARAMETERS, "tool string, parameter string, type string, required boolean"))
    return {(r["conversation_id"], r["call_id"]): r for r in rows.where("kind = 'call'").collect()}


def call(name, arguments, after=None, tool="find"):
    return (name, tool, arguments, after)


def test_links_levels_errors_and_lines(table):
    got = linked(table, [
        (1, 5, "late result", None, "b"), (1, 3, "first result", None, "a"), (1, 4, "ignored", None, "a"),
        (1, 1, None, [call("a", '{ "text": "x",  "limit": 2 }'), call("b", '{"text": 5, "other": [1]}', "a")], None),
        (1, 2, None, [call("c", "{}", "b"), call("d", "no json", "gone"), call("e", "{}", tool="unknown")], None),
        (2, 1, None, [call("a", '{"text":"y"}', "b"), call("b", '{"text":"z"}', "a")], None),
        (None, 1, None, [call("a", "{}")], None), (3, 1, "plain", None, None)])
    assert {k: r["level"] for k, r in got.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): 0, (1, "e"): 0, (2, "a"): None, (2, "b"): None}
    assert got[1, "a"]["errors"] == [] and got[1, "a"]["result"] == "first result"
    assert got[1, "a"]["line"] == '{"arguments":{"limit":2,"text":"x"},"id":"a","name":"find","result":"first result"}'
    assert got[1, "b"]["errors"] == ["unknown parameter other", "wrong type of text"]
    assert got[1, "c"]["errors"] == ["missing parameter text", "no result"]
    assert got[1, "d"]["errors"] == ["arguments are no JSON object", "no result", "unknown dependency"]
    assert got[1, "e"]["errors"] == ["no result", "unknown tool"]
    assert "circular dependency" in got[2, "a"]["errors"]


def test_long_chain_and_no_rows(table):
    chain = [(1, i, f"r{i}", [call(f"c{i}", '{"text":""}', f"c{i - 1}" if i else None)], f"c{i}") for i in range(70)]
    assert {int(k[1][1:]): r["level"] for k, r in linked(table, chain).items()} == {i: i for i in range(70)}
    assert linked(table, []) == {}


def test_reused_ids_stray_results_and_plain_messages(table):
    """Invented chat that starts its call ids anew each turn."""
    rows = [(1, 0, "be brief", None, None, "system"), (1, 1, "hello", None, None, "user"),
            (1, 2, "I look", [call("a", '{"text":"x"}')], None, "assistant"), (1, 3, "one", None, "a", "tool"),
            (1, 4, None, [call("a", '{"text":"y"}', "a")], None, "assistant"), (1, 5, "two", None, "a", "tool"),
            (1, 6, "whose", None, "gone", "tool")]
    got = linked_calls(table(rows, f"{MESSAGES}, role string"),
                       table(PARAMETERS, "tool string, parameter string, type string, required boolean")).collect()
    assert sorted((r["position"], r["kind"], r["level"], r["result"], r["errors"]) for r in got if r["kind"] == "call") == [
        (2, "call", 0, "one", []), (4, "call", 1, "two", [])]
    assert [(r["position"], r["call_id"], r["errors"]) for r in got if r["kind"] == "result"] == [(6, "gone", ["no call"])]
    assert sorted((r["position"], r["line"]) for r in got if r["kind"] == "message") == [
        (0, '{"content":"be brief","role":"system"}'), (1, '{"content":"hello","role":"user"}'),
        (2, '{"content":"I look","role":"assistant"}')]
