import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from feedloom.llm.cascade import build_cascade
from feedloom.llm.queries import URL_VERDICTS_SQL, url_verdicts
from feedloom.llm.url_filter import apply_url_rules
from tests.builders import values
from tests.llm.builders import (
    assert_extra_columns_unchanged,
    get_physical_plan,
    with_clashing_columns,
)
from tests.oracle import assert_matches, get_data_dir

RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/es/", "block"),
    ("example.org", "/es/ok", "allow"),
    ("a.net", "/xyz", "allow"),
    ("b.a.net", "/x", "block"),
    (None, "/", "block"),
]
# Maps each synthetic URL to its expected (host, path, rule, verdict).
CASES = {
    None: ("", "", None, "allow"),
    "bad.com/": ("", "", None, "allow"),
    "http://": ("", "", None, "allow"),
    "http://BAD.com?to=http://example.org/": ("bad.com", "", None, "block"),
    "://x.y.bad.com/a#b": ("x.y.bad.com", "/a", None, "block"),
    "http://notbad.com/": ("notbad.com", "/", None, "allow"),
    "http://bad.org": ("bad.org", "", None, "block"),
    "http://bad.org/": ("bad.org", "/", "org/", "allow"),
    "http://É.example.org/es/\n1": (
        "É.example.org",
        "/es/\n1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org/es/okay": (
        "example.org",
        "/es/okay",
        "example.org/es/ok",
        "allow",
    ),
    "http://b.a.net/xyz": ("b.a.net", "/xyz", "b.a.net/x", "block"),
    f"http://{'a.' * 50_000}org/": (f"{'a.' * 50_000}org", "/", "org/", "allow"),
}


def run_url_filter(spark, rules, domains, **options):
    pages_df = with_clashing_columns(
        spark.createDataFrame(zip([*CASES, *CASES]), "url string").coalesce(2)
    )
    rules = spark.createDataFrame(
        rules, "host string, path string, verdict string"
    ).coalesce(1)
    return apply_url_rules(
        pages_df,
        rules,
        spark.createDataFrame(zip(domains), "domain string").coalesce(1),
        **options,
    )


def test_url_verdicts_match_reference_sql(spark):
    assert_matches(
        url_verdicts(spark, get_data_dir("sf0.1")),
        get_data_dir("sf0.1"),
        URL_VERDICTS_SQL,
    )


def test_filter_cascade_is_exact_over_universe_despite_false_positives(spark):
    universe_df = spark.range(20_000, numPartitions=2).selectExpr(
        "id", "string(id) AS key"
    )
    cascade = build_cascade(
        universe_df.filter("id % 100 = 0"),
        universe_df.union(universe_df),
        bits_per_key=3,
    )
    assert len(cascade.levels) > 3
    assert cascade.holds(pa.array(map(str, range(20_000)))).tolist() == [
        n % 100 == 0 for n in range(20_000)
    ]
    assert sum(level.words.nbytes for level in cascade.levels) < 1000


@pytest.mark.parametrize("options", [{}, {"max_broadcast_keys": 4}])
def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark, options):
    result_df = run_url_filter(
        spark, RULES, ["bad.com", "bad.com", "BAD.org", None, ""], **options
    )
    rows = values(result_df, "url", "host", "path", "rule", "verdict")
    assert (
        len(rows) == 2 * len(CASES)
        and {url: tuple(fields) for url, *fields in rows} == CASES
    )
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    assert_extra_columns_unchanged(result_df)


def test_empty_lists_allow_all_urls_and_invalid_rule_raises(spark):
    assert set(values(run_url_filter(spark, [], []), "rule", "verdict")) == {
        (None, "allow")
    }
    with pytest.raises(PySparkException, match="a rule needs"):
        run_url_filter(spark, [("org", "/", "deny")], [])
