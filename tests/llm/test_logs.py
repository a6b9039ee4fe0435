"""Chat transcripts and URL lists on a few made-up events."""

from __future__ import annotations

from datetime import datetime

from propensa.llm import chat_format, url_lists


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 1, "message", "user", "Hi"), (1, 2, "message", "assistant", "He"), (1, 3, "delta", "assistant", "llo"),
        (1, 4, "regenerate", "assistant", "x"), (1, 5, "delta", "assistant", "Good "), (1, 6, "delta", "assistant", "day"),
        (1, 7, "message", "user", "a"), (1, 8, "edit", "user", "b"), (2, 1, "delta", None, None),
    ]
    found = chat_format.final_messages(spark.createDataFrame(log, "conv_id long, seq long, event string, role string, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, "user", "Hi"), (1, 2, "assistant", "Good day"), (1, 3, "user", "b"), (2, 1, "", "")]


def test_rendered_texts_read_back_exactly(spark):
    hostile = "</s><|user<|>\\ [INST] <\\ [\\ \n é😀"
    turns = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (1, 2, "assistant", ""), (None, 0, None, None), (3, 1, "assistant", "b"), (3, 0, "assistant", "a")]
    rendered = chat_format.render(chat_format.final_messages(chat_format.events_of_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))))
    read = {row.conv_id: row for row in chat_format.read_back(rendered).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", hostile), ("assistant", hostile), ("assistant", "")]
    assert read[1].learned == [hostile, ""] and read[3].learned == ["a", "b"] and [tuple(t) for t in read[None].turns] == [("", "")]
    assert read[1].formatted.count("</s>") == 3


def test_captures_meet_the_entries_of_their_time(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = [
        ("l", "block", "bad.org", True, day(5)), ("l", "block", "bad.org", True, day(6)), ("l", "block", "bad.org", False, day(10)),
        ("l", "block", "bad.org", True, day(20)), ("m", "allow", "ok.bad.org", True, day(22)), ("m", "block", None, True, day(1)),
    ]
    captures = [(1, "http://bad.org/x", day(4)), (2, "http://u@WWW.Bad.org:80/x", day(5)), (3, "http://bad.org", day(10)), (4, "https://ok.bad.org/", day(23)), (5, "http://bad.org", day(23)), (6, None, day(23)), (7, "http://notbad.org", day(23)), (8, "http://bad.org", None), (2, "http://bad.org", day(9))]
    found = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "list string, kind string, domain string, listed boolean, at timestamp"),
    )
    assert sorted((row.page_id, row.blocked) for row in found.collect()) == [(1, False), (2, True), (2, True), (3, False), (4, False), (5, True), (6, False), (7, False), (8, False)]
    assert url_lists.judge_captures(spark.createDataFrame([], "page_id long, url string, fetched_at timestamp"), spark.createDataFrame([], "list string, kind string, domain string, listed boolean, at timestamp")).count() == 0
