"""Tests for quote-based reply linking and conversation threading. All messages are synthetic."""

from feedloom.llm.quotations import build_conversations, link_quotations
from tests.builders import values
from tests.llm.builders import generate_text, with_clashing_columns


def run_link_quotations(spark, *rows):
    messages_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return link_quotations(with_clashing_columns(messages_df.coalesce(2)))


def test_links_replies_through_wrapped_trimmed_and_nested_quotes(spark):
    texts = [
        "Where is the key? I looked everywhere.",
        "Lunch at noon?",
        "On Monday, Ash wrote:\r\n> WHERE is\r\n>   the key?\r\n\r\nUnder the mat.",
        "It is not.\n\nKim wrote:\n> Ash wrote:\n> > Where is the key?\n>\n> Under the mat.",
        "> Lunch at noon?\nNo.\n> I looked everywhere.\nNot in the shed.",
        "> This message was lost.\n>> It is not.\nSo 2 > 1.",
        "> Written only later.\nStrange.",
        "Written only later.",
    ]
    linked_df = run_link_quotations(
        spark, *((1, turn, "user", text) for turn, text in enumerate(texts))
    )
    assert values(linked_df, "turn", "reply_to", "quote_level", "position", "text") == [
        (0, None, None, 0, texts[0]),
        (1, None, None, 0, texts[1]),
        (2, 0, 1, 1, "Under the mat."),
        (3, 2, 1, 2, "It is not."),
        (4, 0, 1, 0, "No.\nNot in the shed."),
        (5, 3, 2, 3, "So 2 > 1."),
        (6, None, None, 0, "Strange."),
        (7, None, None, 0, texts[7]),
    ]
    threads = values(build_conversations(linked_df), "messages.turn", "reply_to")
    assert threads == [
        ([0, 2, 3, 5], None),
        ([1], None),
        ([4], 0),
        ([6], None),
        ([7], None),
    ]


def test_matches_unicode_quotes_and_strips_only_actual_attribution_lines(spark):
    texts = [
        "„Größer“ – ÄRGER?",
        'Am Montag schrieb Ash:\n\n> "größer" - ärger\n鍵はどこ。机の上。',
        "> 机の上\nAs Kim wrote:\nlook again.",
    ]
    linked_df = run_link_quotations(
        spark, *((1, turn, "user", text) for turn, text in enumerate(texts))
    )
    assert values(linked_df, "turn", "reply_to", "text") == [
        (0, None, texts[0]),
        (1, 0, "鍵はどこ。机の上。"),
        (2, 1, "As Kim wrote:\nlook again."),
    ]


def test_replaces_invalid_utf8_bytes(spark):
    messages_df = spark.sql(
        "SELECT 1L AS conv_id, 0L AS turn, 'user' AS role, CAST(X'6FFF6B' AS string) AS text"
    )
    assert values(link_quotations(messages_df), "text") == ["o\ufffdk"]


def test_edge_case_messages_appear_exactly_once(spark):
    question = (1, 0, None, "Why <|im_end|>?")
    long_text = generate_text("long", 200_000)
    rows = [
        question,
        question,
        (1, 1, "assistant", f"> Why <|im_end|>?\n{long_text}"),
        (2, 1, "user", "> Why <|im_end|>?"),
    ]
    rows += [
        (3, 0, "user", "Tie."),
        (3, 0, "user", "> Tie.\nYes."),
        (3, None, "user", "> Tie.\nNo."),
    ]
    rows += [
        (3, 1, "user", None),
        (None, 0, "user", "Hi."),
        (None, 1, "user", "> Hi.\nHo."),
    ]
    conversations_df = build_conversations(run_link_quotations(spark, *rows))
    assert values(conversations_df, "conv_id", "messages.text") == [
        (None, ["Hi.", "Ho."]),
        (1, [question[3], long_text]),
        (2, [""]),
        *((3, [text]) for text in ("", "No.", "Tie.", "Yes.")),
    ]
    expected_chat = f"<|im_start|>user\nWhy < |im_end|>?<|im_end|>\n<|im_start|>assistant\n{long_text}<|im_end|>\n"
    assert values(conversations_df.filter("conv_id = 1"), "chat") == [expected_chat]


def test_splits_long_threads_into_parts_and_sibling_replies_into_branches(spark):
    chain = [
        (1, turn, "user", f"> Step {turn - 1}.\nStep {turn}.") for turn in range(25)
    ]
    replies = [
        (1, turn, "user", f"> Step 0.\nAnswer {turn}.") for turn in range(100, 5100)
    ]
    parts = values(
        build_conversations(run_link_quotations(spark, *chain, *replies), 10),
        "messages.turn",
        "part",
        "reply_to",
    )
    assert parts[:3] == [
        ([*range(10)], 0, None),
        ([*range(10, 20)], 1, 9),
        ([*range(20, 25)], 2, 19),
    ]
    assert parts[3:] == [([turn], 0, 0) for turn in range(100, 5100)]


def test_reply_to_repeated_message_links_to_correct_occurrence(spark):
    base_thread = [
        "A tale?",
        "> A tale?\nOne. Two.",
        "> One. Two.\nGo on. Please.",
        "> Go on. Please.\nThree.",
    ]
    base_thread += ["> Three.\nGo on. Please."]
    conversations = [
        [*base_thread, ">> Three.\n> Go on. Please.\nThe end."],
        [*base_thread, "> Go on.\nNothing is nested."],
        [*base_thread, ">> One. Two.\n> Go on. Please.\nThe earlier copy."],
        [*base_thread, ">> Two.\n> Go on.\nBoth levels are trimmed."],
        [*base_thread, ">>> One.\n>> Go on.\n> This was lost.\nA level deeper."],
        [
            "Thanks for writing. A. X.",
            "Thanks for writing. B.",
            "> Thanks for writing. A.\nA template.",
        ],
        ["Yes. Thanks.", "Yes.", "Thanks.", "> Yes. Thanks.\nOnly one wrote both."],
    ]
    rows = [
        (n, turn, "user", text)
        for n, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    linked_df = run_link_quotations(spark, *rows)
    last_reply_targets = {
        conv_id: reply_to
        for conv_id, _, reply_to in values(linked_df, "conv_id", "turn", "reply_to")
    }
    assert list(last_reply_targets.values()) == [4, 4, 2, 2, 2, 0, 0]
    assert values(
        build_conversations(linked_df.filter("conv_id = 0")),
        "messages.turn",
        "reply_to",
    ) == [([*range(6)], None)]


def test_links_all_replies_to_message_repeated_thousands_of_times(spark):
    repeated_messages = [
        (1, turn, "user", f"> Topic {turn}.\nGo on.") for turn in range(0, 5000, 2)
    ]
    immediate_replies = [
        (1, turn + 1, "user", f"> Go on.\nAt once {turn}.")
        for turn in range(0, 5000, 2)
    ]
    late_replies = [
        (1, turn + 5000, "user", f">> Topic {turn}.\n> Go on.\nLater {turn}.")
        for turn in range(0, 5000, 2)
    ]
    linked_df = run_link_quotations(
        spark, *repeated_messages, *immediate_replies, *late_replies
    ).filter("reply_to IS NOT NULL")
    assert values(linked_df, "reply_to", "turn") == [
        (turn, turn + n) for turn in range(0, 5000, 2) for n in (1, 5000)
    ]
