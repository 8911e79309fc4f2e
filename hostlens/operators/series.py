"""Layout of per-agent series for parallel window work.

Series operators (fill, lags, rolling statistics, exponential averages, leads)
need each agent's rows in order. Partitioning by agent alone would put a hot
agent, which may hold a large share of all rows, into one task. Instead:

* ``time_slices`` cuts every series in time, by counts of rows, into slices of about
  ``rows_per_slice`` rows (one slice for a small agent, many for a hot one);
* ``running_totals`` / ``ranked_series`` give running sums and every row's 1-based
  rank in its whole series from a window inside the slice plus the totals of
  earlier slices (a small table);
* ``halo_blocks`` regroups rows into fixed blocks of ranks and copies the last
  ``back`` rows of each block into the next one (and the first ``forward`` rows
  into the previous one), so windows that look a bounded number of rows back or
  ahead are exact inside each block;
* ``fill_gaps`` fills nulls from the nearest earlier or later value of the series
  with an unbounded reach: inside a slice with windows, across slices with a
  carry computed on the small per-slice summary table.

An empty ``keys`` list treats all rows as one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.config import ROWS_PER_SLICE

SLICE = "_slice"
RANK = "_rank"
BLOCK = "_block"
OWN = "_own"
BUCKET_BITS = (32, 22, 12, 0)  # of microseconds: about 72 minutes, 4 seconds, 4 milliseconds, one


def _join_small(df: DataFrame, small: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join a per-key or per-slice summary back to the rows.

    With no key columns the summary has exactly one row and is broadcast. Otherwise
    the join is left to the planner: AQE broadcasts it when its measured size is
    below the broadcast threshold and otherwise joins on the existing partitioning.
    """
    if not on:
        return df.crossJoin(F.broadcast(small))
    return df.join(small, list(on))


def _slice_starts(series: DataFrame, keys: Sequence[str], rows_per_slice: int) -> DataFrame:
    """Per series an array ``_starts`` of the times (column ``_t``) at which its second, third, ... slice starts.

    Rows are counted in buckets of about an hour; buckets that hold more than a slice
    are counted again in buckets a thousand times shorter, down to a microsecond. So
    neither bursts nor single rows years away make a slice of over twice the target,
    unless more rows than that share one time.
    """
    leaves = None
    for bits in BUCKET_BITS:
        bucket = F.shiftright("_t", bits)
        counts = series.groupBy(*keys, bucket.alias("_bucket")).agg(F.count("*").alias("_rows"))
        full = (F.col("_rows") > rows_per_slice) & F.lit(bits > 0)
        part = counts.where(~full).select(*keys, F.shiftleft("_bucket", bits).alias("_from"), "_rows")
        leaves = part if leaves is None else leaves.union(part)
        again = counts.where(full).select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_bucket")
        if bits == 0 or again.isEmpty():
            break
        series = series.join(again, [*[F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys], bucket == F.col("_bucket")], "left_semi")
    before = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_from").rowsBetween(Window.unboundedPreceding, -1))
    numbered = leaves.withColumn("_number", F.floor(F.coalesce(before, F.lit(0)) / F.lit(rows_per_slice)))
    starts = numbered.groupBy(*keys, "_number").agg(F.min("_from").alias("_from")).where("_number > 0")
    return starts.groupBy(*keys).agg(F.sort_array(F.collect_list("_from")).alias("_starts"))


def _count_up_to(values: Column, limit: Column, most_bits: int = 31) -> Column:
    """How many values of a sorted array are at most ``limit``, by bisection."""
    steps = F.array(*[F.lit(1 << b) for b in range(most_bits - 1, -1, -1)])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (step <= F.size(values) - at) & (F.get(values, at + step - 1) <= limit), at + step).otherwise(at))


def time_slices(df: DataFrame, keys: Sequence[str], ts: str = "ts",
                rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Add ``_slice``: consecutive numbers of time slices per series, of at most twice ``rows_per_slice`` rows each.

    Only series of more rows than that are cut; counting the rows of each series is
    a job of its own. Rows of the same time share a slice. The table of cut series has
    about one entry per ``rows_per_slice`` rows, so it is broadcast and the rows stay where they are.
    """
    series = df.select(*keys, F.unix_micros(F.col(ts)).alias("_t"))
    long = series.groupBy(*keys).agg(F.count("*").alias("_rows")).where(F.col("_rows") > rows_per_slice)
    if long.isEmpty():
        # taken from the time, as Spark wouldn't reuse an exchange by a constant
        return df.withColumn(SLICE, F.coalesce(F.unix_micros(F.col(ts)) * 0, F.lit(0)))
    other = [f"_of_{k}" for k in keys]
    same = [F.col(k).eqNullSafe(F.col(o)) for k, o in zip(keys, other)]
    if keys:
        series = series.join(long.select(*[F.col(k).alias(o) for k, o in zip(keys, other)]), same, "left_semi")
    starts = _slice_starts(series, keys, rows_per_slice).withColumnsRenamed(dict(zip(keys, other)))
    out = df.join(F.broadcast(starts), same, "left") if keys else df.crossJoin(F.broadcast(starts))
    place = F.coalesce(_count_up_to(F.col("_starts"), F.unix_micros(F.col(ts))), F.lit(0))
    return out.withColumn(SLICE, place.cast("long")).select(*df.columns, SLICE)


def halo_blocks(df: DataFrame, block_rows: int, back: int, forward: int = 0,
                rank: str = RANK) -> DataFrame:
    """Add ``_block`` and ``_own``; copy the last ``back`` rows of each block into the
    next block and the first ``forward`` rows into the previous one (``_own = false``).

    Copies are made with one ``explode`` in a single pass over the rows.
    """
    if back > block_rows or forward > block_rows:
        raise ValueError("halo larger than a block")
    zero = F.col(rank) - 1
    blk = F.floor(zero / F.lit(block_rows)).cast("long")
    pos = F.pmod(zero, F.lit(block_rows))
    targets = F.array(blk)
    if back > 0:
        targets = F.when(pos >= block_rows - back, F.array_append(targets, blk + 1)).otherwise(targets)
    if forward > 0:
        targets = F.when((pos < forward) & (blk > 0), F.array_append(targets, blk - 1)).otherwise(targets)
    return (df.withColumn("_home", blk)
            .withColumn(BLOCK, F.explode(targets))
            .withColumn(OWN, F.col(BLOCK) == F.col("_home"))
            .drop("_home"))


def part_carries(edges: DataFrame, keys: Sequence[str], part: str,
                 cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """From per-part edge values (``_last_c``: last non-null in the part,
    ``_first_c``: first non-null), the nearest non-null value before and after
    each part: ``_carry_up_c`` and ``_carry_down_c``."""
    prev_parts = Window.partitionBy(*keys).orderBy(F.col(part).asc()).rowsBetween(
        Window.unboundedPreceding, -1)
    next_parts = Window.partitionBy(*keys).orderBy(F.col(part).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    return edges.select(
        *keys, part, *keep,
        *[F.last(f"_last_{c}", ignorenulls=True).over(prev_parts).alias(f"_carry_up_{c}") for c in cols],
        *[F.last(f"_first_{c}", ignorenulls=True).over(next_parts).alias(f"_carry_down_{c}")
          for c in cols])


def within_part_fills(df: DataFrame, keys: Sequence[str], part: str, order: Sequence[str],
                      cols: Sequence[str], use: Column | None = None) -> DataFrame:
    """Nearest earlier (``_up_c``) and later (``_down_c``) non-null value inside the
    part, counting the row itself, plus ``_pos_up`` / ``_pos_down`` (1 on the first
    / last row of the part). Rows where ``use`` is false are not used as sources.
    """
    asc = [F.col(c).asc() for c in order]
    desc = [F.col(c).desc() for c in order]
    w_up = Window.partitionBy(*keys, part).orderBy(*asc)
    w_down = Window.partitionBy(*keys, part).orderBy(*desc)
    frame_up = w_up.rowsBetween(Window.unboundedPreceding, 0)
    frame_down = w_down.rowsBetween(Window.unboundedPreceding, 0)

    def src(c: str) -> Column:
        return F.col(c) if use is None else F.when(use, F.col(c))

    # One projection per direction, so each direction is one window over one sort.
    out = df.select("*", F.row_number().over(w_up).alias("_pos_up"),
                    *[F.last(src(c), ignorenulls=True).over(frame_up).alias(f"_up_{c}") for c in cols])
    return out.select("*", F.row_number().over(w_down).alias("_pos_down"),
                      *[F.last(src(c), ignorenulls=True).over(frame_down).alias(f"_down_{c}")
                        for c in cols])


def part_edges(filled: DataFrame, keys: Sequence[str], part: str, cols: Sequence[str],
               extra: Sequence[Column] = ()) -> DataFrame:
    """Per part: last and first non-null value of each column, read off the edge rows
    of ``within_part_fills`` output (two rows per part reach the aggregate)."""
    last_row, first_row = F.col("_pos_down") == 1, F.col("_pos_up") == 1
    return (filled.filter(last_row | first_row)
            .groupBy(*keys, part)
            .agg(*[F.max(F.when(last_row, F.col(f"_up_{c}"))).alias(f"_last_{c}") for c in cols],
                 *[F.max(F.when(first_row, F.col(f"_down_{c}"))).alias(f"_first_{c}") for c in cols],
                 *extra))


def resolve_fills(df: DataFrame, cols: Sequence[str], prefer: str) -> DataFrame:
    """Combine in-part fills and carries into the filled columns; drop helpers (one projection)."""
    helpers = {"_pos_up", "_pos_down"} | {f"_{d}_{c}" for c in cols for d in ("up", "down")} | {
        f"_carry_{d}_{c}" for c in cols for d in ("up", "down")}
    filled = {}
    for c in cols:
        earlier = F.coalesce(F.col(f"_up_{c}"), F.col(f"_carry_up_{c}"))
        later = F.coalesce(F.col(f"_down_{c}"), F.col(f"_carry_down_{c}"))
        pick = F.coalesce(earlier, later) if prefer == "earlier" else F.coalesce(later, earlier)
        filled[c] = F.coalesce(F.col(c), pick).alias(c)
    return df.select(*[filled.get(c, F.col(c)) for c in df.columns if c not in helpers])


def fill_gaps(df: DataFrame, keys: Sequence[str], part: str, order: Sequence[str],
              cols: Sequence[str], prefer: str = "earlier", use: Column | None = None) -> DataFrame:
    """Fill nulls of ``cols`` from the same series.

    ``prefer="earlier"``: last earlier non-null value, else the next later one.
    ``prefer="later"``: next later non-null value, else the last earlier one.
    ``part`` cuts the series into ordered, non-overlapping parts (a slice or a
    block). Inside a part two windows (one per direction) find the nearest values;
    across parts a carry comes from a table of two edge rows per part. The edges take a
    pass of their own over the few columns they need, so the whole rows are dealt out once:
    the carries join them where the windows left them.
    """
    filled = within_part_fills(df, keys, part, order, cols, use)
    carries = part_carries(part_edges(filled, keys, part, cols), keys, part, cols)
    return resolve_fills(_join_small(filled, carries, [*keys, part]), cols, prefer)


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   sums: dict[str, Column], slice_col: str = SLICE) -> DataFrame:
    """Add, per name, the running sum of its expression through each row of the series
    (inclusive), exact across slices: a window inside the slice plus the totals of
    earlier slices from a small per-slice table."""
    w = Window.partitionBy(*keys, slice_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.select("*", *[F.sum(e).over(w).alias(f"_loc_{n}") for n, e in sums.items()])
    totals = df.groupBy(*keys, slice_col).agg(*[F.sum(e).alias(f"_tot_{n}") for n, e in sums.items()])
    before = Window.partitionBy(*keys).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, slice_col, *[
        F.coalesce(F.sum(f"_tot_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in sums])
    out = local.join(offsets, [*keys, slice_col])
    helpers = {f"_loc_{n}" for n in sums} | {f"_off_{n}" for n in sums}
    return out.select(*[c for c in out.columns if c not in helpers],
                      *[(F.col(f"_off_{n}") + F.coalesce(F.col(f"_loc_{n}"), F.lit(0))).alias(n) for n in sums])


def ranked_series(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str],
                  rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Add ``_rank`` (1-based position in the series by ``order``) via time slices."""
    sliced = time_slices(df, keys, ts, rows_per_slice)
    return running_totals(sliced, keys, order, {RANK: F.lit(1).cast("long")}).drop(SLICE)


def previous_row(sliced: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Add ``prev_<col>``: the value on the previous row of the series (null on its first row).

    A window looks back inside each slice; the first row of a slice takes the last
    row of the slice before it from a table of one row per slice.
    """
    values = F.struct(*[F.col(c) for c in cols])
    lagged = sliced.withColumn("_lagged", F.lag(values).over(Window.partitionBy(*keys, SLICE).orderBy(*order)))
    last = sliced.groupBy(*keys, SLICE).agg(F.max_by(values, F.struct(*order)).alias("_last"))
    before = last.select(*keys, SLICE, F.lag("_last").over(Window.partitionBy(*keys).orderBy(SLICE)).alias("_before"))
    previous = F.coalesce("_lagged", "_before")
    return _join_small(lagged, before, [*keys, SLICE]).select(
        *sliced.columns, *[previous[c].alias(f"prev_{c}") for c in cols])
