"""Favorite lists replayed from the edit log.

Edit rules: an ``add`` of a non-null item puts it in the user's list unless
the user later (larger ``seq``) removes that item or clears the list.  Rows
with equal ``seq`` are repeated deliveries of one event.  A pair's
``added_seq`` is the smallest seq among its adds that still count, which
orders the list.

No window here spans a whole user's history: one user may own a large
share of all edits.  The replay is a pair of aggregates (last remove per
user and item, last clear per user) joined back to the adds, so every step
is either a partial aggregate or an equi-join that adaptive execution can
split when a key is hot.  Episodes, which need the kills around every add,
cut each history into seq chunks (see :func:`_kills_around`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import utc_date, utc_hour_start

_NEVER = -(2**63)


def _adds(edits: DataFrame) -> DataFrame:
    return edits.where((F.col("op") == "add") & F.col("item_id").isNotNull())


def _last_removes(edits: DataFrame) -> DataFrame:
    return (
        edits.where((F.col("op") == "remove") & F.col("item_id").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(F.max("seq").alias("_rm_seq"))
    )


def _last_clears(edits: DataFrame) -> DataFrame:
    return edits.where(F.col("op") == "clear").groupBy("user_id").agg(F.max("seq").alias("_clear_seq"))


def current_favorites(edits: DataFrame) -> DataFrame:
    """``user_id, item_id, added_seq`` for every pair currently favorited.

    Arrival order and repeated deliveries do not change the result, since it
    only depends on maxima and minima of seq.
    """
    adds = _adds(edits).select("user_id", "item_id", "seq")
    live = (
        adds.join(_last_clears(edits), "user_id", "left")
        .where(F.col("seq") > F.coalesce("_clear_seq", F.lit(_NEVER)))
        .join(_last_removes(edits), ["user_id", "item_id"], "left")
        .where(F.col("seq") > F.coalesce("_rm_seq", F.lit(_NEVER)))
    )
    return live.groupBy("user_id", "item_id").agg(F.min("seq").alias("added_seq"))


def favorites_as_of(edits: DataFrame, as_of: Column) -> DataFrame:
    """Favorites replayed from the edits with ``event_time <= as_of``."""
    return current_favorites(edits.where(F.col("event_time") <= as_of))


# Width, in seq numbers, of the chunks a history is cut into when locating
# the kills around each event; a chunk holds at most this many events.
SEQ_CHUNK = 1 << 16


def _kills_around(rows: DataFrame, parts: list[str], is_kill: Column, prefix: str) -> DataFrame:
    """Add ``{prefix}_prev`` and ``{prefix}_next``: the nearest kill (struct of
    ``k_seq, k_time, k_op``) before and after each row within its group ``parts``,
    by seq.

    A window over a whole group would put a heavy user's history in one task,
    so the history is cut into seq chunks: kills of earlier and later chunks
    come from a window over one summary row per chunk, kills inside a row's
    own chunk from a window over that chunk, and the nearer of the two wins.
    Following kills use a descending running frame, since Spark re-evaluates
    unbounded-following frames row by row.
    """
    kill = F.when(is_kill, F.struct(F.col("seq").alias("k_seq"), F.col("event_time").alias("k_time"), F.col("op").alias("k_op")))
    r = rows.withColumn("_chunk", F.floor(F.col("seq") / F.lit(SEQ_CHUNK))).withColumn("_kill", kill)
    inner = [*parts, "_chunk"]
    earlier = Window.partitionBy(*parts).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*parts).orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        r.groupBy(*inner)
        .agg(F.max("_kill").alias("_cmax"), F.min("_kill").alias("_cmin"))
        .select(*inner, F.max("_cmax").over(earlier).alias("_pc"), F.min("_cmin").over(later).alias("_nc"))
    )
    before = Window.partitionBy(*inner).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*inner).orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_pi", F.max("_kill").over(before)).withColumn("_ni", F.min("_kill").over(after))
    return r.join(chunks, inner).select(
        *rows.columns,
        F.greatest("_pi", "_pc").alias(f"{prefix}_prev"),
        F.least("_ni", "_nc").alias(f"{prefix}_next"),
    )


def favorite_episodes(edits: DataFrame) -> DataFrame:
    """Spans of event time during which a pair is in a user's list.

    Returns ``user_id, item_id, valid_from, valid_to``: the pair is a favorite
    at instant ``t`` exactly when ``valid_from <= t < valid_to`` for one of its
    episodes (``valid_to`` null means still open).

    The list at an instant is the replay, by seq, of the edits that happened
    until then.  Edits may happen in another order than that of their seq, so
    an add counts from its own time until the first instant at which a kill (a
    remove of the pair or a clear of the list) with a larger seq has happened.
    A pair's overlapping spans are joined.

    The clears after each add are found by user and seq chunk, which bounds the
    rows of a heavy user in a task: those of its own chunk in a window, those of
    later chunks from one row per user and chunk.  The removes are found among
    the pair's edits, after adds that only repeat the one before are gone.
    """
    is_add, is_clear, is_remove = (F.col("op") == op for op in ("add", "clear", "remove"))
    rows = edits.where(
        F.col("user_id").isNotNull() & F.col("seq").isNotNull() & (is_clear | ((is_add | is_remove) & F.col("item_id").isNotNull()))
    ).withColumn("seq", F.bitwise_not("seq")).withColumn("_chunk", F.floor(F.col("seq") / F.lit(SEQ_CHUNK)))
    # seq now counts backwards, so the rows before an edit are those with a larger seq
    first_kill = lambda kill, keys, order: F.min(F.when(kill, F.col("event_time"))).over(
        Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )

    by_chunk = ["user_id", "_chunk"]
    clears = rows.where(~is_remove).groupBy(*by_chunk).agg(F.min(F.when(is_clear, F.col("event_time"))).alias("event_time"))
    later = clears.select(*by_chunk, first_kill(F.lit(True), ["user_id"], "_chunk").alias("_later")).where("_later IS NOT NULL")
    own = dedup_edits(rows.withColumn("_own", first_kill(is_clear, by_chunk, "seq")), *by_chunk).where(~is_clear)
    item_ops = own.join(later, by_chunk, "left").withColumn("_cleared", F.least("_own", "_later"))

    # an add that follows another one and ends with it changes nothing
    pair_chunk = Window.partitionBy("user_id", "item_id", "_chunk").orderBy("seq")
    item_ops = item_ops.withColumns({
        "_added": F.lead(F.when(is_add, F.col("event_time"))).over(pair_chunk), "_added_until": F.lead("_cleared").over(pair_chunk)
    }).where(~F.coalesce(is_add & (F.col("_added") <= F.col("event_time")) & F.col("_added_until").eqNullSafe(F.col("_cleared")), F.lit(False)))
    spans = item_ops.withColumn("_removed", first_kill(is_remove, ["user_id", "item_id"], "seq")).where(is_add).select(
        "user_id", "item_id", F.col("event_time").alias("valid_from"), F.least("_cleared", "_removed").alias("valid_to")
    )
    spans = spans.where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
    pair = Window.partitionBy("user_id", "item_id").orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    before = pair.rowsBetween(Window.unboundedPreceding, -1)
    apart = ~F.coalesce(F.max(F.col("valid_to").isNull()).over(before), F.lit(False)) & (F.col("valid_from") > F.coalesce(F.max("valid_to").over(before), F.lit(dt.datetime(1, 1, 2))))
    joined = spans.withColumn("_apart", apart.cast("int")).withColumn("_episode", F.sum("_apart").over(pair))
    episode = Window.partitionBy("user_id", "item_id", "_episode")
    valid_to = F.when(~F.max(F.col("valid_to").isNull()).over(episode), F.max("valid_to").over(episode))
    return joined.select("user_id", "item_id", "valid_from", valid_to.alias("valid_to"), "_apart").where("_apart = 1").drop("_apart")


def favorite_periods(edits: DataFrame) -> DataFrame:
    """``user_id, item_id, added_seq, added_at, ended_seq, ended_at, ended_by``
    for each period in which an item was in a user's list.

    A period starts at the first add after a kill (a remove of the pair or a
    clear of the list) and ends at the next kill, in order of seq; the last
    three columns are null while the item is in the list.

    The previous and next kill of every add are found twice: among the
    user's adds and clears, then among the pair's adds and removes, each
    with :func:`_kills_around`.
    """
    e = dedup_edits(edits)
    item_ops = e.where(F.col("op").isin("add", "remove") & F.col("item_id").isNotNull())
    clears = e.where(F.col("op") == "clear")

    # clears seen by each add (found among the user's adds and clears only)
    user_rows = item_ops.where(F.col("op") == "add").unionByName(clears)
    with_clears = _kills_around(user_rows, ["user_id"], F.col("op") == "clear", "_c").where(F.col("op") == "add")
    pair_rows = with_clears.unionByName(
        item_ops.where(F.col("op") == "remove")
        .withColumn("_c_prev", F.lit(None).cast(with_clears.schema["_c_prev"].dataType))
        .withColumn("_c_next", F.lit(None).cast(with_clears.schema["_c_next"].dataType))
    )
    with_all = _kills_around(pair_rows, ["user_id", "item_id"], F.col("op") == "remove", "_r").where(
        F.col("op") == "add"
    )
    prev_kill = F.greatest(F.col("_c_prev.k_seq"), F.col("_r_prev.k_seq"))
    next_kill = F.least(F.col("_c_next"), F.col("_r_next"))
    epochs = with_all.select(
        "user_id", "item_id", "seq", "event_time",
        F.coalesce(prev_kill, F.lit(_NEVER)).alias("_epoch"),
        next_kill.alias("_next"),
    )
    episodes = epochs.groupBy("user_id", "item_id", "_epoch").agg(
        F.min(F.struct("seq", "event_time")).alias("_first"),
        F.min("_next").alias("_end"),
    )
    return episodes.select(
        "user_id",
        "item_id",
        F.col("_first.seq").alias("added_seq"),
        F.col("_first.event_time").alias("added_at"),
        F.col("_end.k_seq").alias("ended_seq"),
        F.col("_end.k_time").alias("ended_at"),
        F.col("_end.k_op").alias("ended_by"),
    )


# Width of the time buckets of the band join in favorites_at: one week.
BAND_BUCKET_SECONDS = 7 * 24 * 3600


def _time_bucket(ts: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("long")


def favorites_at(episodes: DataFrame, moments: DataFrame, key: str, time_col: str,
                 bucket_seconds: int = BAND_BUCKET_SECONDS) -> DataFrame:
    """Favorites of each moment's user at that moment.

    ``moments`` has ``key, user_id, time_col``; returns ``key, user_id,
    item_id`` for every episode open at the moment.

    Joining on the user alone would pair every moment of a user with every
    episode of that user, quadratic for a heavy user.  This is a band join on
    time buckets instead: each episode is repeated for every bucket it
    overlaps (an open episode up to its user's last moment), each moment falls
    in one bucket, and the equi-join on (user, bucket) is followed by the
    exact interval test.  The candidates are then the result plus the
    episodes that start or end inside a moment's bucket, and a heavy user's
    rows spread over its buckets instead of one task.
    """
    width = bucket_seconds * 1_000_000
    m = moments.select(key, "user_id", F.col(time_col).alias("_t")).withColumn(
        "_b", _time_bucket(F.col("_t"), width)
    )
    last = m.groupBy("user_id").agg(F.max("_b").alias("_last"))
    first = _time_bucket(F.col("valid_from"), width)
    stop = F.least(F.coalesce(_time_bucket(F.col("valid_to"), width), F.col("_last")), F.col("_last"))
    spans = episodes.join(last, "user_id").withColumn(
        "_b", F.explode(F.sequence(first, F.greatest(first, stop)))
    )
    return m.join(spans, ["user_id", "_b"]).where(
        (F.col("valid_from") <= F.col("_t"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_t")))
    ).select(key, "user_id", "item_id")


def last_edit_times(edits: DataFrame, moments: DataFrame, time_col: str,
                    bucket_seconds: int = BAND_BUCKET_SECONDS) -> DataFrame:
    """``moments`` with ``list_time``: when their user last edited favorites, at
    ``time_col`` or before it (null: never).  The list has not changed since.

    Histories are cut into time buckets, as one user may own most edits: the
    last edit is in the moment's own bucket, or else the last of an earlier one.
    """
    rows = moments.withColumns({"_at": F.col(time_col), "_edit": F.lit(None).cast("timestamp"), "_asked": F.lit(True)}).unionByName(
        edits.select("user_id", F.col("event_time").alias("_at"), F.col("event_time").alias("_edit")), allowMissingColumns=True
    ).withColumn("_b", _time_bucket(F.col("_at"), bucket_seconds * 1_000_000))
    earlier = Window.partitionBy("user_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("user_id", "_b").agg(F.max("_edit").alias("_last")).select("user_id", "_b", F.max("_last").over(earlier).alias("_before"))
    own = F.max("_edit").over(Window.partitionBy("user_id", "_b").orderBy("_at"))  # edits of the same instant included
    return rows.withColumn("_own", own).where("_asked").join(buckets, ["user_id", "_b"]).select(
        *moments.columns, F.coalesce("_own", "_before").alias("list_time")
    )


def dedup_edits(edits: DataFrame, *dealt_by: str) -> DataFrame:
    """One row per seq; rows equal in seq are copies of one event.

    Copies agree in every column, so edits that are already dealt out by the
    columns ``dealt_by`` are not shuffled again."""
    return edits.dropDuplicates([*dealt_by, "seq"])


def hourly_activity(edits: DataFrame) -> DataFrame:
    """Edits and editing users per UTC hour and operation, of distinct edits."""
    return edits.groupBy(utc_hour_start("event_time").alias("hour_start"), "op").agg(
        F.count(F.lit(1)).alias("n_edits"), F.count_distinct("user_id").alias("n_users")
    )


def edit_problems(edits: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """Every distinct event with ``reason``: ``null_item`` for an add or
    remove without an item, ``unknown_item`` when the item is not a catalog
    id, null when the event can apply.  Clears are never bad."""
    known = catalog_keys.select("item_id", F.lit(True).alias("_known"))
    e = dedup_edits(edits).join(known, "item_id", "left")
    is_item_op = F.col("op").isin("add", "remove")
    reason = (
        F.when(F.col("op") == "clear", F.lit(None).cast("string"))
        .when(is_item_op & F.col("item_id").isNull(), F.lit("null_item"))
        .when(F.col("_known").isNull(), F.lit("unknown_item"))
    )
    return e.select("seq", "user_id", "op", "item_id", "event_time", reason.alias("reason"))


def favorite_churn(edits: DataFrame) -> DataFrame:
    """Per user: adds, removes and clears (null-item events included), first
    and last edit time, and the size of the final list."""
    e = dedup_edits(edits)
    activity = e.groupBy("user_id").agg(
        F.count(F.when(F.col("op") == "add", 1)).alias("n_add"),
        F.count(F.when(F.col("op") == "remove", 1)).alias("n_remove"),
        F.count(F.when(F.col("op") == "clear", 1)).alias("n_clear"),
        F.min("event_time").alias("first_edit"),
        F.max("event_time").alias("last_edit"),
    )
    sizes = current_favorites(edits).groupBy("user_id").agg(F.count(F.lit(1)).alias("final_size"))
    return activity.join(sizes, "user_id", "left").fillna(0, ["final_size"])


def favorite_item_counts(favorites: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """Users currently holding each item, and whether the item is a catalog id."""
    known = catalog_keys.select("item_id", F.lit(True).alias("in_catalog"))
    counts = favorites.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_users"))
    return counts.join(known, "item_id", "left").fillna(False, ["in_catalog"])


def daily_totals(edits: DataFrame) -> DataFrame:
    """Users holding favorites and favorites held at the end of every UTC day
    from the first to the last edit, plus distinct edits per day.

    Episodes become +1/-1 deltas on the days they open and close; a running
    sum over the (small, one row per day) table of daily deltas gives the
    totals.  Users are counted the same way from per-user list sizes.
    """
    deltas = favorite_episodes(edits).select(
        "user_id", F.stack(F.lit(2), utc_date("valid_from"), F.lit(1), utc_date("valid_to"), F.lit(-1)).alias("day", "d")
    ).where("day IS NOT NULL")
    # per user per day change in list size; a user counts while the size > 0
    per_user_day = deltas.groupBy("user_id", "day").agg(F.sum("d").alias("d"))
    changes = _user_activation_deltas(per_user_day).groupBy("day").agg(F.sum("d").alias("fav_d"), F.sum("u").alias("user_d"))
    bounds = edits.agg(F.min(utc_date("event_time")).alias("lo"), F.max(utc_date("event_time")).alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    edits_per_day = dedup_edits(edits).groupBy(utc_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("n_edits"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = calendar.join(changes, "day", "left").join(edits_per_day, "day", "left").fillna(0, ["fav_d", "user_d", "n_edits"])
    # one row per calendar day: a single small window task
    return out.select(
        "day",
        F.sum("user_d").over(w).cast("long").alias("n_users"),
        F.sum("fav_d").over(w).cast("long").alias("n_favorites"),
        F.col("n_edits").cast("long").alias("n_edits"),
    )


def _user_activation_deltas(per_user_day: DataFrame) -> DataFrame:
    """``day, d, u``: each change in a list's size with, as ``u``, +1 on days a
    user's list goes from empty to non-empty and -1 when it empties.  Uses a per-user running sum of daily size changes; rows per
    user are bounded by the number of days in the log."""
    w = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sized = per_user_day.select("user_id", "day", "d", F.sum("d").over(w).alias("size"))
    prev = F.lag("size", 1, 0).over(Window.partitionBy("user_id").orderBy("day"))
    flagged = sized.select("day", "d", "size", prev.alias("prev"))
    return flagged.select(
        "day",
        "d",
        (F.when((F.col("size") > 0) & (F.col("prev") <= 0), 1)
         .when((F.col("size") <= 0) & (F.col("prev") > 0), -1)
         .otherwise(0)).alias("u"),
    )
