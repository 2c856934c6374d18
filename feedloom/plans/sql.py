"""DuckDB SQL fragments shared by the ``_SQL`` queries, independent of the Spark code they validate."""

from __future__ import annotations


def integer(path: str, doc: str = "doc") -> str:
    """Return SQL that extracts a JSON field if it is an unquoted 64-bit integer, otherwise NULL."""
    value = f"json_extract({doc}, '$.{path}')"
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({value} AS BIGINT) END"


def flag(path: str) -> str:
    """Return SQL that extracts a JSON field if it is a boolean, otherwise NULL."""
    return f"CASE WHEN json_type(doc, '$.{path}') = 'BOOLEAN' THEN json_extract(doc, '$.{path}')::BOOLEAN END"


def text(path: str, doc: str = "doc") -> str:
    """Return SQL that extracts a JSON field as a string."""
    return f"json_extract_string({doc}, '$.{path}')"


def is_object(path: str) -> str:
    """Return SQL that checks whether a JSON field is an object."""
    return f"(json_type(doc, '$.{path}') IS NOT DISTINCT FROM 'OBJECT')"


def feed_date(path: str = "created_at") -> str:
    """Return SQL that parses a JSON field using the feed file timestamp format."""
    return f"try_strptime(substr({text(path)}, 5), '%b %d %H:%M:%S %z %Y')"


def format_message_date(timestamp: str) -> str:
    """Return SQL that formats a timestamp in the format used by messages."""
    return f"strftime(timezone('UTC', {timestamp}), '%Y-%m-%d %H:%M:%S.%f')"


def time_bucket(timestamp: str, minutes: int = 15) -> str:
    """Return SQL that floors a timestamp to the start of its epoch-aligned window."""
    return f"to_timestamp(floor(epoch({timestamp}) / {minutes * 60}) * {minutes * 60})"


def day(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"timezone('UTC', {timestamp})::DATE"


def build_window_count_query(relation: str, by: str = "") -> str:
    """Build a query counting ids in ``relation`` per 15-minute ``created_at`` window and optional ``by`` column."""
    return f"""
    SELECT {by + "," if by else ""} count(id) AS count, {time_bucket("created_at")} AS window_start,
           window_start + INTERVAL 15 MINUTE AS window_end
    FROM {relation} WHERE created_at IS NOT NULL GROUP BY ALL"""


MESSAGE_DATE = rf"""
    CASE WHEN regexp_full_match({text("created_at")}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{{6}}')
    THEN timezone('UTC', try_strptime({text("created_at")}, '%Y-%m-%d %H:%M:%S.%f')) END"""

ARRIVAL_ORDER = "arrived_at, partition_id, msg_offset"
PROFILE_COLUMNS = "name, screen_name, location, url, description, verified"
USER_COUNTERS = (
    "followers_count, friends_count, listed_count, favourites_count, statuses_count"
)
USER_COLUMNS = f"id, {PROFILE_COLUMNS}, {USER_COUNTERS}, created_at"
POST_COLUMNS = "id, text, retweet_count, favorite_count, lang, retweeted, created_at"

_TEXT_FIELDS = ("name", "screen_name", "location", "url", "description", "text", "lang")
_COUNTER_PREFIXES = (
    "followers",
    "friends",
    "listed",
    "favourites",
    "statuses",
    "retweet",
    "favorite",
)

FIELD_PROJECTIONS = ", ".join(
    [
        f"{integer('id')} AS id",
        *(f"{text(name)} AS {name}" for name in _TEXT_FIELDS),
        *(f"{flag(name)} AS {name}" for name in ("verified", "retweeted")),
        *(
            f"{integer(prefix + '_count')} AS {prefix}_count"
            for prefix in _COUNTER_PREFIXES
        ),
        f"{integer('user.id')} AS user_id",
        f"{integer('retweeted_status.id')} AS original_id",
    ]
)

# ``parsed`` holds all messages, ``valid`` those with an id, and ``firsts`` and ``new_*`` the first message per id.
WITH_MESSAGES = rf"""
WITH decoded AS (SELECT *, try(decode(msg_value)) AS body FROM topic_messages),
requoted AS (
    SELECT *, CASE WHEN json_valid(body) THEN body ELSE array_to_string([
        CASE WHEN token LIKE $$'%'$$
        THEN '"' || regexp_replace(replace(token[2:-2], $$\'$$, $$'$$), '\\?"', '\\"', 'g') || '"' ELSE token END
        FOR token IN regexp_extract_all(body, $$(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|.$$)], '') END AS standard
    FROM decoded),
documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(standard) AND regexp_matches(standard, '^\s*[{{]') THEN standard END AS doc
    FROM requoted),
parsed AS (SELECT *, {FIELD_PROJECTIONS}, {MESSAGE_DATE} AS created_at FROM documents),
valid AS (SELECT * FROM parsed WHERE id IS NOT NULL AND topic IN ('users', 'tweet', 'retweet')),
firsts AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY {ARRIVAL_ORDER}) = 1),
new_users AS (SELECT * FROM firsts WHERE topic = 'users'),
new_tweets AS (SELECT * FROM firsts WHERE topic = 'tweet'),
new_retweets AS (SELECT * FROM firsts WHERE topic = 'retweet')"""

# ``lines`` holds all lines, ``statuses`` those with an id, and ``records`` the per-topic records extracted from them.
WITH_FEED = rf"""
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*[{{]') THEN line END AS doc FROM feed_lines),
statuses AS (
    SELECT *, {integer("id")} AS status_id, {is_object("retweeted_status")} AS is_retweet
    FROM lines WHERE status_id IS NOT NULL),
first_statuses AS (
    SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY file_name, line_no) = 1),
parts AS (
    SELECT file_name, line_no, file_time, 'users' AS topic, doc -> '$.user' AS doc FROM statuses
    UNION ALL
    SELECT file_name, line_no, file_time, 'tweet', if(is_retweet, json_extract(doc, '$.retweeted_status'), doc::JSON)
    FROM statuses
    UNION ALL
    SELECT file_name, line_no, file_time, 'retweet', doc::JSON FROM statuses WHERE is_retweet),
records AS (SELECT *, {FIELD_PROJECTIONS}, {feed_date()} AS created_at FROM parts WHERE id IS NOT NULL),
first_records AS (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY file_name, line_no) = 1),
tag_objects AS (
    SELECT status_id, {feed_date()} AS created_at, unnest(json_extract(doc, '$.entities.hashtags[*]')) AS tag
    FROM first_statuses),
tags AS (
    SELECT DISTINCT status_id, created_at, lower({text("text", "tag")}) AS hashtag
    FROM tag_objects WHERE json_type(tag, '$.text') = 'VARCHAR' AND hashtag <> '')"""

# Deduplicate by id, keeping the earliest-inserted tweet and retweet and the latest-inserted user profile.
STORED_CTES = """
tweets AS (SELECT DISTINCT ON (id) * FROM stored_tweets WHERE id IS NOT NULL ORDER BY id, inserted_at),
retweets AS (SELECT DISTINCT ON (id) * FROM stored_retweets WHERE id IS NOT NULL ORDER BY id, inserted_at),
users AS (SELECT DISTINCT ON (id) * FROM stored_users WHERE id IS NOT NULL ORDER BY id, inserted_at DESC)"""

STORED_ROWS_CTE = """
stored_rows AS (
    SELECT 'users' AS topic, * FROM stored_users
    UNION ALL BY NAME SELECT 'tweet' AS topic, * FROM stored_tweets
    UNION ALL BY NAME SELECT 'retweet' AS topic, * FROM stored_retweets)"""
