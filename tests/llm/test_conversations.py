"""Conversations rebuilt from quotes; all messages are made up for the test."""

from tillroll.llm.quoted_replies import build_conversations

MESSAGES = "message_id string, mailbox long, sent_at long, role string, text string, depth int"


def test_replies_find_their_conversation(spark):
    rows = [
        ("a", 1, 1, "user", "Where is my parcel?\n\nIt was due on Monday.", 0),
        ("b", 1, 2, "agent", "On its way.\n\nOn Monday, Ann wrote:\n> where is  my parcel?\n>\n> It was due on Monday.", 0),
        ("c", 1, 3, "user", "thanks\n> On its way.\n>> Where is my parcel?\n>> It was due on Monday.", 0),
        ("d", 1, 4, "user", "Another question", 0),
        ("e", 1, 5, "agent", "Yes?\n> Another question", 0),
        ("f", 1, 6, "user", "thanks\n> Yes?\n> > Another question", 0),
        ("g", 1, 7, "agent", "Welcome.\n> thanks\n> > Yes?", 0),
        ("h", 2, 8, "agent", "No such text here.\n> Another question", 0),
        ("i", 2, 9, None, None, 0), (None, None, None, None, ">", 0), ("d", 1, 4, "user", "Another question", 0),
    ]
    found = build_conversations(spark.createDataFrame(rows, MESSAGES)).collect()
    assert len(found) == len(rows)
    place = {r.message_id: (r.conversation_id, r.depth, r.parent_id) for r in found}
    assert place["c"] == ("a", 2, "b") and place["f"] == ("d", 2, "e") and place["g"] == ("d", 3, "f")
    assert place["h"] == ("h", 0, None) and place["i"] == ("i", 0, None)
    assert {r.text for r in found if r.message_id == "b"} == {"On its way."}


def test_long_conversation_and_no_messages(spark):
    rows = [("0", 1, 0, "user", "turn 0", 0)] + [(str(i), 1, i, "user", f"turn {i}\n> turn {i - 1}", 0) for i in range(1, 300)]
    found = build_conversations(spark.createDataFrame(rows, MESSAGES)).collect()
    assert [(r.conversation_id, r.depth) for r in found] == [("0", i) for i in range(300)]
    assert build_conversations(spark.createDataFrame([], MESSAGES)).count() == 0


def test_equal_openings_begin_separate_conversations(spark):
    rows = [(f"{kind}{i:03}", 1, 10 * i + at, "user", text, 0) for i in range(200)
            for kind, at, text in (("a", 0, "Please find the report attached"),
                                   ("b", 1, f"Got number {i}\n> Please find the report attached"))]
    found = build_conversations(spark.createDataFrame(rows, MESSAGES)).collect()
    assert all(r.conversation_id == "a" + r.message_id[1:] for r in found)


def test_reply_to_a_missing_message_joins_the_one_before(spark):
    rows = [("a", 1, 1, "user", "Where is my parcel?", 0),
            ("c", 1, 3, "user", "Thanks\n> On its way.\n>> Where is my parcel?", 0),
            ("e", 1, 5, "user", "Fine\n> Gone\n>> Also gone\n>>> Thanks\n>>>> On its way.", 0)]
    found = build_conversations(spark.createDataFrame(rows, MESSAGES)).collect()
    assert [(r.message_id, r.conversation_id, r.parent_id) for r in found] == [("a", "a", None), ("c", "a", "a"), ("e", "a", "c")]


def test_quotes_of_some_paragraphs_are_found(spark):
    rows = [("a", 1, 1, "user", "The parcel is late.\n\nIt was due on Monday.\n\nRegards", 0),
            ("b", 1, 2, "user", "Something else altogether.\n\nRegards", 0),
            ("c", 1, 3, "agent", "Sorry.\n> The parcel is late.\n>\n> It was due on Monday.", 0),
            ("d", 1, 4, "agent", "Which one?\n> A message that nobody kept.\n>\n> Regards", 0)]
    found = build_conversations(spark.createDataFrame(rows, MESSAGES)).collect()
    assert {r.message_id: r.parent_id for r in found} == {"a": None, "b": None, "c": "a", "d": None}


def test_very_long_quotes_and_blanks(spark):
    rows = [("a", 1, 1, "user", "Where is my parcel?", 0),
            ("b", 1, 2, "agent", "Gone.\n> Where is my parcel?\n" + "> and so on\n" * 100_000, 0),
            ("c", 1, 3, "agent", ">" * 100_000 + " deep\nYes." + " " * 100_000, 0),
            ("d", 1, 4, "user", "Hm" + " " * 100_000 + "x" + "\n \t" * 50_000, 0)]
    found = build_conversations(spark.createDataFrame(rows, MESSAGES)).collect()
    assert {r.message_id: r.text for r in found if r.message_id in "bc"} == {"b": "Gone.", "c": "Yes."}
