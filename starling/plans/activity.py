"""Analytics over the staged activity log (`log_events`: the 18 event columns
plus `log_file`).

Listener-ordered analyses (tier spells, inactivity sessions) first reduce each
(listener, day) slice to a few run summaries with a window over that slice,
then merge runs across days with a window over the summaries. A listener who
holds a large share of all rows is therefore spread over one task per day, and
the per-listener window only sees a handful of rows per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.calendar import epoch_ms_to_date, epoch_ms_to_second
from starling.schemas import EVENTS_DATA

PLAY_PAGE = "NextSong"
FEEDBACK_PAGES = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}
EVENT_COLUMNS = tuple(EVENTS_DATA.columns)
MS_PER_DAY = 86_400_000


def is_play() -> Column:
    return F.col("page") == PLAY_PAGE


def distinct_events(events: DataFrame) -> DataFrame:
    """Exact repeated rows counted once: distinct over the 18 event columns
    (the delivery file is not part of an event's identity)."""
    return events.select(*EVENT_COLUMNS).distinct()


def _day_chunk(ts: Column) -> Column:
    return F.floor(ts / F.lit(MS_PER_DAY))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC date: listeners with any action, with a play, and on the paid tier.

    Rows are first reduced to one per (date, listener) with map-side partial
    aggregation; the three listener counts are then plain sums, so no listener
    set is expanded once per distinct count.
    """
    src = events.where(F.col("userId").isNotNull())
    per_listener = src.groupBy(epoch_ms_to_date("ts").alias("activity_date"), "userId").agg(
        F.max(is_play().cast("int")).alias("_played"),
        F.max((F.col("level") == "paid").cast("int")).alias("_paid"))
    return per_listener.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.coalesce(F.sum("_played"), F.lit(0)).cast("bigint").alias("playing_users"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast("bigint").alias("paid_users"),
    )


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date: exact action count and a HyperLogLog++ estimate of distinct
    listeners (fixed-size sketches merge map-side, so no listener set moves)."""
    src = events.where(F.col("userId").isNotNull())
    return src.groupBy(epoch_ms_to_date("ts").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("actions"),
        F.greatest(F.approx_count_distinct("userId", rsd), F.lit(1)).cast("bigint").alias("active_users_estimate"),
    )


def play_length_quantiles(events: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999),
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of reported track length over distinct plays.

    percentile_approx keeps a mergeable sketch with rank error 1/accuracy and
    always returns an input value.
    """
    src = distinct_events(events.where(is_play())).where(F.col("length").isNotNull())
    qs = list(quantiles)
    est = src.agg(F.percentile_approx("length", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("length_estimate"))
    return est.select(F.inline(pairs))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (listener, app session) over distinct events."""
    src = distinct_events(events.where(F.col("userId").isNotNull()))
    play = is_play()
    return src.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("actions"),
        F.count(F.when(play, 1)).alias("plays"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listening_seconds"),
        F.count_distinct(F.when(play & F.col("song").isNotNull() & F.col("artist").isNotNull(),
                                F.struct("song", "artist"))).alias("tracks"),
    )


def listening_time_by_user(events: DataFrame) -> DataFrame:
    """Per listener: distinct plays, listening seconds, distinct tracks, first and last play."""
    src = distinct_events(events.where(is_play() & F.col("userId").isNotNull()))
    return src.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("listening_seconds"),
        F.count_distinct(F.when(F.col("song").isNotNull() & F.col("artist").isNotNull(),
                                F.struct("song", "artist"))).alias("tracks"),
        F.min("ts").alias("first_play_ts"),
        F.max("ts").alias("last_play_ts"),
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per daily log file: rows, rows from earlier / later days, and the largest lateness."""
    file_date = F.to_date(F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})", 1))
    src = events.select("log_file", file_date.alias("file_date"), epoch_ms_to_date("ts").alias("event_date"))
    late = F.col("event_date") < F.col("file_date")
    return src.groupBy("log_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(F.col("event_date") > F.col("file_date"), 1)).alias("early_rows"),
        F.max(F.when(late, F.datediff("file_date", "event_date"))).cast("int").alias("max_late_days"),
    )


def duplicate_events_report(events: DataFrame) -> DataFrame:
    """One row measuring exact repeats and same-second play repeats.

    The log is read once: rows are counted per distinct row, those per event, and those per
    second. The last two groupings share one shuffle, as both are partitioned by the second.
    """
    same_second = ["_second", *[c for c in EVENT_COLUMNS if c != "ts"]]
    rows = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_rows"))
    rows = rows.withColumn("_second", F.floor(F.col("ts") / 1000)).repartition("_second", "userId", "sessionId")
    per_event = rows.groupBy("ts", *same_second).agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    per_second = per_event.groupBy(*same_second).agg(
        F.sum("_rows").alias("_rows"), F.sum("_distinct").alias("_distinct"), F.count(F.lit(1)).alias("_events"))

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return per_second.agg(
        total(F.col("_rows")).alias("rows"),
        total(F.col("_distinct")).alias("distinct_rows"),
        total(F.when(is_play(), F.col("_rows"))).alias("plays"),
        total(F.when(is_play(), F.col("_events"))).alias("distinct_plays"),
        F.count(F.when(is_play(), 1)).alias("second_plays"))


def concurrent_sessions(events: DataFrame) -> DataFrame:
    """Listeners with two or more app sessions open at one instant, with the peak.

    Sessions are first reduced to closed [first, last] intervals (one row each).
    A sweep over each listener's interval endpoints - openings before closings
    at the same instant, so touching intervals overlap - gives the peak. The
    sweep sees two rows per session, not the listener's events.
    """
    src = events.where(F.col("userId").isNotNull())
    sessions = src.groupBy("userId", "sessionId").agg(F.min("ts").alias("s"), F.max("ts").alias("e"))
    points = sessions.select("userId", F.inline(F.array(
        F.struct(F.col("s").alias("t"), F.lit(1).alias("d")), F.struct(F.col("e").alias("t"), F.lit(-1).alias("d")))))
    w = (Window.partitionBy("userId").orderBy(F.col("t"), F.col("d").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    peak = points.withColumn("open", F.sum("d").over(w)).groupBy("userId").agg(
        F.count(F.when(F.col("d") == 1, 1)).alias("sessions"), F.max("open").alias("max_concurrent"))
    return peak.where(F.col("max_concurrent") >= 2).select(
        F.col("userId").alias("user_id"), "sessions", F.col("max_concurrent").cast("bigint"))


def page_counts(events: DataFrame) -> DataFrame:
    """Actions and distinct listeners per (page, auth)."""
    return events.groupBy("page", "auth").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("userId").alias("listeners"))


def error_rate_by_day(events: DataFrame) -> DataFrame:
    """Per UTC date: actions, errors (status 404 or page 'Error') and their share."""
    err = (F.col("status") == 404) | (F.col("page") == "Error")
    agg = events.groupBy(epoch_ms_to_date("ts").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("actions"), F.count(F.when(err, 1)).alias("errors"))
    return agg.withColumn("error_share", F.col("errors").cast("double") / F.col("actions"))


def tier_conversion(events: DataFrame) -> DataFrame:
    """Listeners per (first tier, last tier), and how many ever changed tier."""
    src = events.where(is_play() & F.col("userId").isNotNull() & F.col("level").isNotNull())
    per_user = src.groupBy("userId").agg(
        F.min(F.struct("ts", "level"))["level"].alias("first_level"),
        F.max(F.struct("ts", "level"))["level"].alias("last_level"),
        (F.count_distinct("level") >= 2).alias("_changed"),
    )
    return per_user.groupBy("first_level", "last_level").agg(
        F.count(F.lit(1)).alias("listeners"), F.count(F.when(F.col("_changed"), 1)).alias("changed"))


def registration_lag(events: DataFrame) -> DataFrame:
    """Per listener with a play: registration (whole ms), first play and lag in whole days."""
    src = events.where(F.col("userId").isNotNull())
    per_user = src.groupBy(F.col("userId").alias("user_id")).agg(
        F.min(F.floor("registration")).cast("bigint").alias("registered_ms"),
        F.min(F.when(is_play(), F.col("ts"))).alias("first_play_ts"),
    ).where(F.col("first_play_ts").isNotNull())
    lag = F.floor((F.col("first_play_ts") - F.col("registered_ms")) / F.lit(MS_PER_DAY)).cast("bigint")
    return per_user.withColumn("lag_days", lag)


def user_level_history(events: DataFrame) -> DataFrame:
    """Maximal stretches of consecutive plays on one tier, per listener.

    Plays at the same ts are ordered by level. Day slices are reduced to runs
    first, then runs are merged across days.
    """
    src = distinct_events(events.where(is_play() & F.col("userId").isNotNull() & F.col("level").isNotNull()))
    points = src.groupBy("userId", "ts", "level").agg(F.count(F.lit(1)).alias("n"))
    points = points.withColumn("chunk", _day_chunk(F.col("ts")))
    w = Window.partitionBy("userId", "chunk").orderBy("ts", "level")
    flagged = points.withColumn(
        "_new", F.coalesce((F.lag("level").over(w) != F.col("level")).cast("int"), F.lit(1)))
    flagged = flagged.withColumn("run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = flagged.groupBy("userId", "chunk", "run").agg(
        F.first("level").alias("level"), F.min("ts").alias("first_ts"), F.sum("n").alias("n"))
    wu = Window.partitionBy("userId").orderBy("chunk", "run")
    runs = runs.withColumn(
        "_new", F.coalesce((F.lag("level").over(wu) != F.col("level")).cast("int"), F.lit(1)))
    runs = runs.withColumn("spell", F.sum("_new").over(wu.rowsBetween(Window.unboundedPreceding, 0)))
    spells = runs.groupBy("userId", "spell").agg(
        F.first("level").alias("level"), F.min("first_ts").alias("valid_from"), F.sum("n").alias("plays"))
    ws = Window.partitionBy("userId").orderBy("spell")
    return spells.select(
        F.col("userId").alias("user_id"), "level", "valid_from",
        F.lead("valid_from").over(ws).alias("valid_to"), F.col("plays").cast("bigint"))


def gap_sessions(events: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Inactivity-gap sessions per listener over distinct events: a new window
    starts when consecutive ts differ by more than `gap_ms`.

    Day slices are sessionized first; summaries are then merged across days
    when the gap between them is small enough.
    """
    return merge_runs(day_runs(distinct_events(events.where(F.col("userId").isNotNull())), gap_ms), gap_ms)


def day_runs(events: DataFrame, gap_ms: int) -> DataFrame:
    """(userId, chunk, s, e, n, p): the inactivity-gap sessions of each listener's day by itself,
    with first and last ts, events and plays. `events` has no repeats and no null listeners."""
    pts = events.groupBy("userId", "ts").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(is_play(), 1)).alias("p"))
    pts = pts.withColumn("chunk", _day_chunk(F.col("ts")))
    w = Window.partitionBy("userId", "chunk").orderBy("ts")
    pts = pts.withColumn("_new", F.coalesce(((F.col("ts") - F.lag("ts").over(w)) > gap_ms).cast("int"), F.lit(1)))
    pts = pts.withColumn("run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return pts.groupBy("userId", "chunk", "run").agg(
        F.min("ts").alias("s"), F.max("ts").alias("e"), F.sum("n").alias("n"), F.sum("p").alias("p")).drop("run")


def merge_runs(runs: DataFrame, gap_ms: int) -> DataFrame:
    """Sessions from the runs of single days: runs of one listener that are near enough are joined."""
    wu = Window.partitionBy("userId").orderBy("s")
    runs = runs.withColumn("_new", F.coalesce(((F.col("s") - F.lag("e").over(wu)) > gap_ms).cast("int"), F.lit(1)))
    runs = runs.withColumn("win", F.sum("_new").over(wu.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("userId", "win").agg(
        F.min("s").alias("window_start"), F.max("e").alias("window_end"),
        F.sum("n").cast("bigint").alias("events"), F.sum("p").cast("bigint").alias("plays"),
    ).select(F.col("userId").alias("user_id"), "window_start", "window_end", "events", "plays")


def track_feedback(events: DataFrame) -> DataFrame:
    """(song, artist, plays, thumbs_up, thumbs_down, playlist_adds) for each played track.

    Feedback names no track, so it counts for what its session played last; tracks that started at
    the same moment each get it. That moment is looked for in the day of the feedback first, then
    in the last plays of the session's earlier days. Repeated rows count once.
    """
    session = ["userId", "sessionId"]
    steps = distinct_events(events.where(F.col("userId").isNotNull() & F.col("page").isin(PLAY_PAGE, *FEEDBACK_PAGES)))
    steps = steps.withColumns({"day": _day_chunk(F.col("ts")), "played": F.when(is_play(), F.col("ts"))})
    tracks = steps.where(is_play()).groupBy(*session, "played", "song", "artist").agg(F.count(F.lit(1)).alias("plays"))

    earlier_days = Window.partitionBy(*session).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = steps.groupBy(*session, "day").agg(F.max("played").alias("played")).select(
        *session, "day", F.max("played").over(earlier_days).alias("before"))
    same_day = Window.partitionBy(*session, "day").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    feedback = steps.withColumn("played", F.max("played").over(same_day)).where(~is_play()).join(before, [*session, "day"])
    counts = feedback.groupBy(*session, F.coalesce("played", "before").alias("played")).agg(
        *[F.count_if(F.col("page") == page).alias(name) for page, name in FEEDBACK_PAGES.items()])
    return tracks.join(counts, [*session, "played"], "left").groupBy("song", "artist").agg(
        F.sum("plays").alias("plays"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in FEEDBACK_PAGES.values()])


def _as_text(field) -> Column:
    c = F.col(f"`{field.name}`")
    kind = field.dataType.simpleString()
    if kind == "string":
        return c
    if kind in ("double", "float"):
        return (c + F.lit(0.0)).cast("string")
    return c.cast("string")


def profile_staged_log(events: DataFrame) -> DataFrame:
    """Per column: rows, nulls, exact distinct non-null values and empty strings.

    Columns are unpivoted into (column, value) pairs and counted per pair with
    map-side partial aggregation; numbers are compared by value (-0.0 = 0.0).
    """
    fields = events.schema.fields
    text_cols = [f.name for f in fields if f.dataType.simpleString() == "string"]
    stack_args = [x for f in fields for x in (F.lit(f.name), _as_text(f))]
    long = events.select(F.stack(F.lit(len(fields)), *stack_args).alias("column_name", "value"))
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    is_text = F.col("column_name").isin(text_cols)
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(is_text & (F.col("value") == ""), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("empty_strings"),
    )



# Reference SQL (DuckDB) over the activity log. `event_day` is the UTC date of
# 1970-01-01 plus floor(ts / 1000) seconds.
_DAY = "CAST(make_timestamp(CAST(floor(ts / 1000.0) AS BIGINT) * 1000000) AS DATE)"
_EVENT_COLS = ", ".join(EVENT_COLUMNS)

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS activity_date, COUNT(DISTINCT userId) AS active_users,
       COUNT(DISTINCT userId) FILTER (WHERE page = 'NextSong') AS playing_users,
       COUNT(DISTINCT userId) FILTER (WHERE level = 'paid') AS paid_users
FROM log_events WHERE userId IS NOT NULL GROUP BY 1"""

SESSION_SUMMARY_SQL = f"""
SELECT userId AS user_id, sessionId AS session_id, MIN(ts) AS first_ts, MAX(ts) AS last_ts,
       COUNT(*) AS actions, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COALESCE(SUM(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listening_seconds,
       COUNT(DISTINCT (song, artist)) FILTER (WHERE page = 'NextSong' AND song IS NOT NULL
                                              AND artist IS NOT NULL) AS tracks
FROM (SELECT DISTINCT {_EVENT_COLS} FROM log_events WHERE userId IS NOT NULL)
GROUP BY 1, 2"""

LISTENING_TIME_BY_USER_SQL = f"""
SELECT userId AS user_id, COUNT(*) AS plays, COALESCE(SUM(length), 0.0) AS listening_seconds,
       COUNT(DISTINCT (song, artist)) FILTER (WHERE song IS NOT NULL AND artist IS NOT NULL) AS tracks,
       MIN(ts) AS first_play_ts, MAX(ts) AS last_play_ts
FROM (SELECT DISTINCT {_EVENT_COLS} FROM log_events WHERE page = 'NextSong' AND userId IS NOT NULL)
GROUP BY 1"""

LATE_ARRIVALS_SQL = f"""
SELECT log_file, file_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE event_date < file_date) AS late_rows,
       COUNT(*) FILTER (WHERE event_date > file_date) AS early_rows,
       CAST(MAX(file_date - event_date) FILTER (WHERE event_date < file_date) AS INTEGER) AS max_late_days
FROM (SELECT log_file, CAST(regexp_extract(log_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS file_date,
             {_DAY} AS event_date FROM log_events)
GROUP BY 1, 2"""

DUPLICATE_EVENTS_REPORT_SQL = f"""
SELECT (SELECT COUNT(*) FROM log_events) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM log_events)) AS distinct_rows,
       (SELECT COUNT(*) FROM log_events WHERE page = 'NextSong') AS plays,
       (SELECT COUNT(*) FROM (SELECT DISTINCT {_EVENT_COLS} FROM log_events WHERE page = 'NextSong')) AS distinct_plays,
       (SELECT COUNT(*) FROM (SELECT DISTINCT {_EVENT_COLS.replace('ts,', 'floor(ts / 1000.0) AS ts,')}
                              FROM log_events WHERE page = 'NextSong')) AS second_plays"""

CONCURRENT_SESSIONS_SQL = """
WITH sessions AS (
    SELECT userId, sessionId, MIN(ts) AS s, MAX(ts) AS e FROM log_events
    WHERE userId IS NOT NULL GROUP BY 1, 2),
points AS (SELECT userId, s AS t, 1 AS d FROM sessions UNION ALL SELECT userId, e AS t, -1 AS d FROM sessions),
sweep AS (SELECT userId, SUM(d) OVER (PARTITION BY userId ORDER BY t, d DESC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open FROM points),
peak AS (SELECT userId, MAX(open) AS max_concurrent FROM sweep GROUP BY userId)
SELECT p.userId AS user_id, (SELECT COUNT(*) FROM sessions s WHERE s.userId = p.userId) AS sessions,
       CAST(p.max_concurrent AS BIGINT) AS max_concurrent
FROM peak p WHERE p.max_concurrent >= 2"""

PAGE_COUNTS_SQL = """
SELECT page, auth, COUNT(*) AS actions, COUNT(DISTINCT userId) AS listeners FROM log_events GROUP BY 1, 2"""

ERROR_RATE_BY_DAY_SQL = f"""
SELECT {_DAY} AS activity_date, COUNT(*) AS actions,
       COUNT(*) FILTER (WHERE status = 404 OR page = 'Error') AS errors,
       CAST(COUNT(*) FILTER (WHERE status = 404 OR page = 'Error') AS DOUBLE) / COUNT(*) AS error_share
FROM log_events GROUP BY 1"""

TIER_CONVERSION_SQL = """
WITH p AS (SELECT userId, ts, level FROM log_events
           WHERE page = 'NextSong' AND userId IS NOT NULL AND level IS NOT NULL),
per_user AS (
    SELECT userId,
           arg_min(level, (ts, level)) AS first_level,
           arg_max(level, (ts, level)) AS last_level,
           COUNT(DISTINCT level) >= 2 AS changed
    FROM p GROUP BY userId)
SELECT first_level, last_level, COUNT(*) AS listeners, COUNT(*) FILTER (WHERE changed) AS changed
FROM per_user GROUP BY 1, 2"""

REGISTRATION_LAG_SQL = """
SELECT user_id, registered_ms, first_play_ts,
       CAST(floor((first_play_ts - registered_ms) / 86400000.0) AS BIGINT) AS lag_days
FROM (SELECT userId AS user_id, CAST(MIN(floor(registration)) AS BIGINT) AS registered_ms,
             MIN(ts) FILTER (WHERE page = 'NextSong') AS first_play_ts
      FROM log_events WHERE userId IS NOT NULL GROUP BY 1)
WHERE first_play_ts IS NOT NULL"""

USER_LEVEL_HISTORY_SQL = f"""
WITH p AS (SELECT userId, ts, level, COUNT(*) AS n
           FROM (SELECT DISTINCT {_EVENT_COLS} FROM log_events
                 WHERE page = 'NextSong' AND userId IS NOT NULL AND level IS NOT NULL)
           GROUP BY 1, 2, 3),
f AS (SELECT *, CASE WHEN LAG(level) OVER w IS NULL OR LAG(level) OVER w <> level THEN 1 ELSE 0 END AS new
      FROM p WINDOW w AS (PARTITION BY userId ORDER BY ts, level)),
s AS (SELECT *, SUM(new) OVER (PARTITION BY userId ORDER BY ts, level
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell FROM f),
g AS (SELECT userId, spell, MIN(level) AS level, MIN(ts) AS valid_from, SUM(n) AS plays FROM s GROUP BY 1, 2)
SELECT userId AS user_id, level, valid_from,
       LEAD(valid_from) OVER (PARTITION BY userId ORDER BY spell) AS valid_to, CAST(plays AS BIGINT) AS plays
FROM g"""

GAP_SESSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT {_EVENT_COLS} FROM log_events WHERE userId IS NOT NULL),
f AS (SELECT userId, ts, page,
             CASE WHEN ts - LAG(ts) OVER (PARTITION BY userId ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS new
      FROM d),
s AS (SELECT *, SUM(new) OVER (PARTITION BY userId ORDER BY ts
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS win FROM f)
SELECT userId AS user_id, MIN(ts) AS window_start, MAX(ts) AS window_end, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays
FROM s GROUP BY userId, win"""
