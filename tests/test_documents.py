import json
import random

import pytest
from pyspark.sql import functions as F

from feedloom.functions.documents import (
    strict_variant_get,
    is_single_json_value,
    parse_object,
)
from feedloom.functions.layout import pretty_print_json
from feedloom.operators.messages import parse_topic_records
from feedloom.schemas import TWEET
from feedloom.sources.dataset import Dataset

FIELD_TYPES = {
    "id": "bigint",
    "text": "string",
    "user": "struct<id: bigint>",
    "flag": "boolean",
}


def parse_documents(spark, texts, **options):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [
        row[0]
        for row in df.select(
            parse_object(F.col("text"), FIELD_TYPES, **options)
        ).collect()
    ]


def test_parse_object_requires_single_complete_object(spark):
    # Synthetic documents that are deliberately malformed.
    malformed = [
        None,
        "",
        " ",
        "null",
        "42",
        '[{"id":1}]',
        '{"id":1',
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},',
    ]
    malformed += [
        '{"id":1},{"id":2}',
        '{"id":1}]}',
        '{"id":1,"x":NaN}',
        '{"id":1,"user":{"x":tru},"text":"a"}',
    ]
    malformed += ['{"id":1,"text":"a\\q,"flag":true}', "{'id':1}"]
    malformed += [
        '{"id":9}],"values":[{"id":10}',
        '{"id":11},null],"x":[1',
        '{"id":1},{}]}',
    ]
    assert parse_documents(spark, malformed) == [None] * len(malformed)
    assert None not in parse_documents(
        spark, ["{}", ' {"id":1}\n', '{"_flaw":"a member like any other"}']
    )


def test_fuzzed_document_validity_matches_python_json(spark):
    valid_json = json.dumps(
        {
            "id": 12,
            "user": {"id": 3, "tags": [1, {"a": None}]},
            "text": 'é "q"',
            "flag": True,
            "n": 1.5,
        }
    )
    rng = random.Random(1)
    texts = []
    fragments = [
        *'{}[]",:\\ x1',
        ",null",
        "]}",
        '],"values":[',
        '],"x":[1',
        '{"id":1}',
        ',"k":',
    ]
    for _ in range(8000):
        start = min(rng.randrange(len(valid_json) + 20), len(valid_json))
        inserted = "".join(rng.choices(fragments, k=rng.choice([0, 1, 1, 2, 3])))
        texts.append(
            valid_json[:start]
            + inserted
            + valid_json[start + rng.choice([0, 1, 2, 9, 200]) :]
        )

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    results = zip(texts, parse_documents(spark, texts))
    assert [
        text for text, parsed in results if (parsed is not None) != is_json_object(text)
    ] == []


def test_detects_single_json_value_of_any_type(spark):
    valid = ["null", " 1e400 ", "9" * 2000, "'a'", "[]", '{"a":1,"a":[true]}']
    malformed = [
        None,
        "",
        " ",
        "1,2",
        "[1",
        "1]",
        '1],"x":[1',
        "NaN",
        "01",
        "{} {}",
        "None",
        '"a',
    ]
    df = spark.createDataFrame(zip(valid + malformed), "text string").select(
        is_single_json_value(F.col("text"))
    )
    assert [row[0] for row in df.collect()] == [True] * len(valid) + [False] * len(
        malformed
    )


def test_pretty_print_preserves_tokens(spark):
    documents = [
        {"a": [1, {}, [], {"b": None}], 'q"{,:': "x\\", "é": "it's [ ]"},
        [[[]]],
        7,
        "text",
        {},
    ]
    expected = {
        json.dumps(value, indent=n): json.dumps(value, indent=2)
        for value in documents
        for n in (None, 1)
    }
    numbers = ["1e400", "-0.10000000000000000000001", "9" * 40]
    expected[f"[{','.join(numbers)}]"] = "[\n  {},\n  {},\n  {}\n]".format(*numbers)
    expected |= {
        """{'a':'it\\'s "so"'}""": """{\n  "a": "it's \\"so\\""\n}""",
        None: None,
    }
    df = spark.createDataFrame(zip(list(expected) * 50), "text string").coalesce(1)
    assert set(
        map(tuple, df.select("text", pretty_print_json(F.col("text"))).collect())
    ) == set(expected.items())


def test_ids_are_exact_or_null(spark):
    ids = [2**63 - 1, -(2**63), 2**53 + 1, 2**63, "7", 7.0, 7.5, True, None, [7]]
    parsed = parse_documents(
        spark, [json.dumps({"id": value, "text": "kept"}) for value in ids]
    )
    assert [row.id for row in parsed] == ids[:3] + [None] * 7
    assert {row.text for row in parsed} == {"kept"}


def test_type_mismatch_does_not_affect_other_fields(spark):
    [row] = parse_documents(spark, ['{"flag":"yes","user":[{"id":2}],"text":5,"id":1}'])
    assert row.asDict() == {"id": 1, "text": "5", "user": None, "flag": None}


def test_single_quotes_option_preserves_apostrophes(spark):
    texts = [
        "{'id': 5, 'text': 'say \"hi\"'}",
        '{"id": 6, "text": "it\'s"}',
        "{'id': 7, 'flag': False}",
    ]
    single_quoted, double_quoted, dict_repr = parse_documents(
        spark, texts, single_quotes=True
    )
    assert (single_quoted.text, double_quoted.text, dict_repr) == (
        'say "hi"',
        "it's",
        None,
    )


@pytest.mark.parametrize(
    ("text", "integer", "string"),
    [("7", 7, None), ("7.0", None, None), ('"7"', None, "7"), ("null", None, None)],
)
def test_variants_are_not_coerced(spark, text, integer, string):
    variant = F.parse_json(F.lit(text))
    assert tuple(
        spark.range(1)
        .select(
            strict_variant_get(variant, "bigint"), strict_variant_get(variant, "string")
        )
        .first()
    ) == (integer, string)


def test_filters_are_pushed_down_without_duplicate_parsing(spark, odd_dir, capsys):
    parse_topic_records(
        Dataset(spark, odd_dir).messages(), TWEET, "created_at"
    ).dropna().explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("StructField(created_at,StringType") == 1
    assert "EqualTo(topic,tweet)" in plan
    assert "favorite_count" not in plan and "msg_key" not in plan
