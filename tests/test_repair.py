"""Tests that compare rejected-message repair with Python's built-in parsers. The malformed messages are synthetic."""

import ast
import json

from feedloom.maintenance.repair import repair_messages, republish_repaired
from feedloom.operators.messages import get_rejected_messages
from feedloom.plans.messages import QUARANTINE_MESSAGES_SQL, repair_rejected_messages
from feedloom.schemas import TOPICS, TWEET
from feedloom.sources.brokers import FolderBroker
from feedloom.streaming.ingest import start_ingest
from feedloom.streaming.runner import follow
from tests.builders import message, messages, values
from tests.oracle import query_rows, get_data_dir


def reference_repair(payload):
    text = (payload or b"").decode(errors="replace")
    for parse in (json.loads, ast.literal_eval):
        try:
            document = parse(text)
            has_valid_id = (
                type(document.get("id")) is int and abs(document["id"]) < 2**63
            )
            return (
                document
                if has_valid_id
                else {**document, "id": int(document["id_str"])}
            )
        except (ValueError, SyntaxError, KeyError, AttributeError):
            continue
    return None


def test_repairs_every_message_python_can_parse(spark):
    data_dir = get_data_dir("sf0.1")
    rejected = {
        tuple(row[:4]): reference_repair(row[4])
        for row in query_rows(data_dir, QUARANTINE_MESSAGES_SQL)
    }
    expected = {
        key: document
        for key, document in rejected.items()
        if document and key[0] in TOPICS
    }
    repaired = {
        tuple(row[:4]): json.loads(row[5])
        for row in values(repair_rejected_messages(spark, data_dir))
    }

    # In this dataset, every message with invalid bytes is also truncated, so it cannot be repaired.
    assert {reason for *_, reason in repaired} == {"bad_id", "not_object"}
    assert repaired == expected


def test_repairing_dict_repr_preserves_text(spark):
    texts = [
        "None of it is True",
        "it's \"False\", 'None'",
        "no\xa0break \\x41",
        "flag \U000e0067",
        "long " * 50_000,
    ]
    dict_reprs = [
        repr({"id": n, "lang": None, "text": text, "retweeted": True})
        for n, text in enumerate(texts)
    ]
    rejected_df = get_rejected_messages(
        messages(spark, *(message("tweet", text.encode()) for text in dict_reprs))
    )
    documents = [
        json.loads(payload)
        for _, payload in values(repair_messages(rejected_df), "id", "msg_value")
    ]
    assert [(document["text"], document["retweeted"]) for document in documents] == [
        (text, True) for text in texts
    ]


def test_repaired_messages_are_reingested(spark, tmp_path, warehouse, run):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    malformed = [
        b'{"id": 1.5, "id_str": "1"}',
        b'{"id": 2, "text": "\xff"}',
        b'{"id": 3',
        b'{"id_str": "x"}',
        None,
    ]
    malformed += [b'{"id": "4"}']
    broker.publish(
        messages(spark, *(message("tweet", payload) for payload in malformed))
    )
    for _ in range(3):
        follow(start_ingest(broker.subscribe(["tweet"]), "tweet", warehouse, run))
        republish_repaired(warehouse, broker)
    assert values(warehouse.table(TWEET.table).read(), "id", "text") == [
        (1, None),
        (2, "�"),
        (4, None),
    ]
