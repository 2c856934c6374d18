"""Queries that run each corpus operator on a full table in a corpus folder, returning one result row per input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import corpus
from feedloom.llm.corpus import read_table
from feedloom.llm.decontamination import mark_contamination
from feedloom.llm.embeddings import near_duplicate_vectors
from feedloom.llm.language import identify_languages, train_language_model
from feedloom.llm.mixing import epoch_order, plan_mixture
from feedloom.llm.quotations import build_conversations, link_quotations
from feedloom.llm.repeats import mark_repeated_passages, remaining_bytes, remaining_text
from feedloom.llm.simhash import find_near_duplicate_groups
from feedloom.llm.tokens import count_tokens
from feedloom.llm.toxicity import THRESHOLD, score_toxicity
from feedloom.llm.url_filter import apply_url_rules
from feedloom.llm.warc import WebArchive
from feedloom.sources.scratch import materialize, make_scratch_path


def chat_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages as chat conversations, in reply order and with quotes removed."""
    return build_conversations(
        link_quotations(read_table(spark, folder, "conversations"))
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's benchmark overlap: matched word count, matched items and longest match."""
    marked = mark_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return marked.select("doc_id", "overlap.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        *(
            F.col("longest")[name].alias(f"longest_{name}")
            for name in ("n_words", "doc_word", "item_id", "item_word")
        ),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document and epoch sampled by the corpus recipe, with its token count and sort key."""
    docs = count_tokens(read_table(spark, folder, "documents"))
    token_counts = materialize(docs.select("doc_id", "lang", "source", "n_tokens"))
    plan = plan_mixture(token_counts, corpus.RECIPE)
    return plan.select(token_counts).withColumn(
        "epoch_order", epoch_order(plan.seed, F.col("epoch"))
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed, and which rule matched."""
    rules = spark.createDataFrame(
        corpus.URL_RULES, "host string, path string, verdict string"
    )
    blocked_domains = spark.createDataFrame(
        zip(corpus.BLOCKED_DOMAINS), "domain string"
    )
    verdicts = apply_url_rules(
        read_table(spark, folder, "pages"), rules, blocked_domains
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
    WITH urls AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages),
    rules(rule_host, rule_path, ruling) AS (VALUES {", ".join(map(str, corpus.URL_RULES))}),
    domains AS (SELECT unnest({corpus.BLOCKED_DOMAINS}) AS domain)
    SELECT page_id, host, path, rule_host || rule_path AS rule,
           coalesce(ruling, if(EXISTS (FROM domains WHERE ends_with('.' || host, '.' || domain)), 'block', 'allow'))
               AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id among its near duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    held_out = corpus.held_out_for_language()
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group and whether deduplication keeps it."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, look up each URL in the capture index and summarize the records read back."""
    pages = read_table(spark, folder, "pages")
    archive = WebArchive(spark, make_scratch_path(spark, "archive"))
    archive.write(pages)
    return archive.read(archive.index.find(pages)).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
               if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS original
        FROM pages)
    SELECT * EXCLUDE original, if(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
    FROM payloads"""


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the byte and span counts of each document's 400-byte repeats, and a digest of the remaining bytes.

    The last column is the cleaned ``text``. It excludes those repeats and also every repeated passage of over 50 words,
    regardless of byte length, so it can be shorter than the counts and digest imply. Null text is treated as empty.
    """
    marked = mark_repeated_passages(read_table(spark, folder, "documents"))
    text = F.coalesce("text", F.lit(""))
    return marked.select(
        "doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        F.expr(
            "aggregate(repeats, 0L, (sum, span) -> sum + span.end - span.start)"
        ).alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2(remaining_bytes(text, F.col("repeats")), 256).alias("kept_sha256"),
        remaining_text(text, F.col("repeats"), F.col("runs")).alias("text"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels that are not held out."""
    model = corpus.corpus_toxicity_model(spark, folder)
    return score_toxicity(
        read_table(spark, folder, "documents"), model, "score"
    ).select(
        "doc_id",
        corpus.held_out_for_toxicity().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
