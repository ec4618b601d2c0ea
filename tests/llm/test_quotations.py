"""Rebuilding conversations; the messages are made up."""

from dockflow.llm.components import components
from dockflow.llm.quotations import link_conversations


def test_answers_follow_what_they_quote(spark):
    rows = [
        (1, "Is the dock free at noon?"),
        (2, "Where is the new scanner?"),
        (3, "> Is the dock free at  noon?\nYes, it is."),
        (4, "> Where is the new scanner?\nOn my desk."),
        (5, ">> Is the dock free at noon?\n> Yes, it is.\n\nGood, I'll come."),
        (6, "> A line nobody wrote\nHello"),
        (7, None),
        (8, ""),
    ]
    found = link_conversations(spark.createDataFrame(rows, "message_id long, text string"))
    assert {r.message_id: tuple(r)[1:] for r in found.collect()} == {
        1: (1, None, 0, "Is the dock free at noon?"),
        2: (2, None, 0, "Where is the new scanner?"),
        3: (1, 1, 1, "Yes, it is."),
        4: (2, 2, 1, "On my desk."),
        5: (1, 3, 2, "Good, I'll come."),
        6: (6, None, 0, "Hello"),
        7: (7, None, 0, None),
        8: (8, None, 0, ""),
    }


def parents(spark, rows):
    found = link_conversations(spark.createDataFrame(rows, "message_id long, text string"))
    return {r.message_id: (r.conversation_id, r.parent_id) for r in found.collect()}


def test_conversations_that_open_alike(spark):
    rows = [(k, "Good morning" if k % 2 else "> Good morning\nHello") for k in range(1, 401)]
    want = {k: (k, None) if k % 2 else (k - 1, k - 1) for k in range(1, 401)}
    assert parents(spark, rows) == want


def test_quotes_wrapped_anew_or_shortened(spark):
    rows = [
        (1, "The new scanner is on the\ndesk beside the second dock.\n\nBring it back at noon."),
        (2, "> The new scanner is\n> on the desk beside the\n> second dock.\nThanks"),
        (3, "> desk beside the second dock.\nWhich desk?"),
    ]
    assert parents(spark, rows) == {1: (1, None), 2: (1, 1), 3: (1, 1)}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(5, 5), (129, 100)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    want = {k: 0 for k in range(21)} | {k: 100 for k in range(100, 130)}
    assert dict(map(tuple, found.collect())) == want and found.count() == len(want)
