"""Gap fills and range repair over wide rows, in device or global scope.

The series a fill walks is each device's wide rows in time order (device
scope) or all wide rows ordered by devicename, deviceid and time (global
scope).  A single window over a whole series would put a device, or
everything, into one task, so each series is cut into contiguous chunks
(the hour bucket by default):

1. Every chunk is reduced to a one-row summary per sensor: its first and
   last non-null value, where its last non-null sits, and its last in-range
   value.
2. Windows over the summaries, which are much smaller than the rows, give
   each chunk its carry-ins: the first value of the nearest later chunk
   (for the backward fill) and the last valid value of the nearest earlier
   chunk (for the repair).  In global scope a second level does the same
   over per-device summaries, so values cross device boundaries.
3. The carry-ins are joined back on (deviceid, chunk) and running windows
   inside each chunk finish the fill.  Both windows share the chunk
   partitioning of the wide rows, so no row is shuffled again.

The backward fill runs first and the repair reads its result, so a gap takes
the next value even when that value is invalid, and is then repaired from
the last valid one.  Repair never clamps: a ruled cell that is null or out of
range takes the nearest earlier in-range cell of its column, else the default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltwave.operators.scan import ordered_scan
from siltwave.operators.wide import SensorFrame

UNB = Window.unboundedPreceding


def _in_range(c: Column, lo: float, hi: float) -> Column:
    return c.between(F.lit(lo), F.lit(hi))


def _device_level(summary: DataFrame, frame: SensorFrame, specs) -> DataFrame:
    """Add carry columns from earlier/later chunks of the same device.

    specs: list of (output, source, direction) with direction 'later'
    (nearest later chunk's non-null source) or 'earlier'.
    """
    chunk = frame.chunk
    later = Window.partitionBy("deviceid").orderBy(F.col(chunk).desc()).rowsBetween(UNB, -1)
    earlier = Window.partitionBy("deviceid").orderBy(F.col(chunk).asc()).rowsBetween(UNB, -1)
    cols = [F.last(src, ignorenulls=True).over(later if d == "later" else earlier).alias(out)
            for out, src, d in specs]
    return summary.select("*", *cols)


def _global_level(summary: DataFrame, frame: SensorFrame, specs) -> DataFrame:
    """Complete carry columns across devices in (devicename, deviceid) order.

    specs: (output, source, direction).  Each device is reduced to the first
    (for 'later') or last (for 'earlier') non-null source over its chunks;
    an ordered scan over these per-device rows, distributed by name ranges,
    gives the value carried in from the neighbouring devices; it fills the
    carry of chunks that had none inside their own device.
    """
    chunk = frame.chunk
    aggs = []
    for out, src, d in specs:
        t = F.when(F.col(src).isNotNull(), F.col(chunk))
        aggs.append((F.min_by(src, t) if d == "later" else F.max_by(src, t)).alias(f"_dev_{out}"))
    devices = summary.groupBy("devicename", "deviceid").agg(*aggs)
    scan_specs = [(f"_x_{out}", f"_dev_{out}", "first_after" if d == "later" else "last_before")
                  for out, _, d in specs]
    across = ordered_scan(devices, ["devicename", "deviceid"], scan_specs).select(
        "deviceid", *[s[0] for s in scan_specs])
    joined = summary.join(across, "deviceid", "left")
    return joined.select(
        *[c for c in summary.columns if c not in {out for out, _, _ in specs}],
        *[F.coalesce(F.col(out), F.col(f"_x_{out}")).alias(out) for out, _, _ in specs])


def _settle(summary: DataFrame, frame: SensorFrame) -> DataFrame:
    """In global scope, compute the chunk summaries once and cut their lineage.

    The cross-device scans run as jobs of their own; without the cut each of
    them, and the final plan, would recompute the readings join and pivot
    behind the summaries.  The summaries hold one row per chunk, far fewer
    than the wide rows, and go to the session's reliable checkpoint folder.
    """
    if frame.settings.scope == "global":
        return summary.checkpoint(eager=True)
    return summary


def _carries(summary: DataFrame, frame: SensorFrame, specs) -> DataFrame:
    summary = _device_level(summary, frame, specs)
    if frame.settings.scope == "global":
        summary = _global_level(summary, frame, specs)
    return summary


def _join_carries(frame: SensorFrame, carries: DataFrame, columns: list[str]) -> DataFrame:
    return frame.df.join(carries.select("deviceid", frame.chunk, *columns), ["deviceid", frame.chunk], "left")


def _chunk_window(frame: SensorFrame, descending: bool) -> Window:
    order = F.col("devicetimestamp").desc() if descending else F.col("devicetimestamp").asc()
    return Window.partitionBy("deviceid", frame.chunk).orderBy(order).rowsBetween(UNB, Window.currentRow)


def backward_fill(frame: SensorFrame, source: str = "v", target: str = "b") -> SensorFrame:
    """Each null cell takes the nearest later non-null cell of its column; trailing nulls stay."""
    n = len(frame.names)
    t = F.col("devicetimestamp")
    aggs = [F.min_by(frame.col(i, source), F.when(F.col(frame.col(i, source)).isNotNull(), t)).alias(f"_f{i}")
            for i in range(n)]
    summary = _settle(frame.df.groupBy("devicename", "deviceid", frame.chunk).agg(*aggs), frame)
    specs = [(f"_ca{i}", f"_f{i}", "later") for i in range(n)]
    carries = _carries(summary, frame, specs)
    df = _join_carries(frame, carries, [s[0] for s in specs])
    w = _chunk_window(frame, descending=True)
    filled = [F.coalesce(F.last(frame.col(i, source), ignorenulls=True).over(w), F.col(f"_ca{i}"))
              .alias(frame.col(i, target)) for i in range(n)]
    df = df.select(*[c for c in frame.df.columns], *filled)
    return frame.with_df(df)


def forward_fill(frame: SensorFrame, source: str = "v", target: str = "f") -> SensorFrame:
    """Each null cell takes the nearest earlier non-null cell of its column; leading nulls stay."""
    n = len(frame.names)
    t = F.col("devicetimestamp")
    aggs = [F.max_by(frame.col(i, source), F.when(F.col(frame.col(i, source)).isNotNull(), t)).alias(f"_l{i}")
            for i in range(n)]
    summary = _settle(frame.df.groupBy("devicename", "deviceid", frame.chunk).agg(*aggs), frame)
    specs = [(f"_cf{i}", f"_l{i}", "earlier") for i in range(n)]
    carries = _carries(summary, frame, specs)
    df = _join_carries(frame, carries, [s[0] for s in specs])
    w = _chunk_window(frame, descending=False)
    filled = [F.coalesce(F.last(frame.col(i, source), ignorenulls=True).over(w), F.col(f"_cf{i}"))
              .alias(frame.col(i, target)) for i in range(n)]
    df = df.select(*[c for c in frame.df.columns], *filled)
    return frame.with_df(df)


def apply_range_rules(frame: SensorFrame, source: str = "v", indices=None, value_of=lambda cell: cell,
                      default: Column | None = None) -> SensorFrame:
    """Backward fill every column, then repair each ruled column against its range.

    Adds `_b{i}` (backward filled) for every column and `_r{i}` (final) for
    every column: repaired for ruled ones, equal to `_b{i}` otherwise.
    indices limits the repair to some ruled columns.  Cells may be structs:
    value_of then reads the number that the rules check, and default is the
    cell used where there is no valid one.
    """
    default = F.lit(float(frame.settings.default)) if default is None else default
    n = len(frame.names)
    ruled = [r for r in frame.ruled() if indices is None or r[0] in indices]
    t = F.col("devicetimestamp")
    aggs = [F.max(t).alias("_last_t")]
    for i in range(n):
        c = F.col(frame.col(i, source))
        aggs.append(F.min_by(c, F.when(c.isNotNull(), t)).alias(f"_f{i}"))
    for i, lo, hi in ruled:
        c = F.col(frame.col(i, source))
        aggs.append(F.max(F.when(c.isNotNull(), t)).alias(f"_lt{i}"))
        aggs.append(F.max_by(c, F.when(_in_range(value_of(c), lo, hi), t)).alias(f"_li{i}"))
    summary = _settle(frame.df.groupBy("devicename", "deviceid", frame.chunk).agg(*aggs), frame)

    # Carry-in of the backward fill: first value of the nearest later chunk.
    specs_a = [(f"_ca{i}", f"_f{i}", "later") for i in range(n)]
    summary = _carries(summary, frame, specs_a)

    # Last in-range backward-filled value of each chunk: the carry-in itself
    # when it fills the chunk's trailing rows and is valid, else the chunk's
    # own last valid reading.
    lastb = []
    for i, lo, hi in ruled:
        trailing = F.col(f"_lt{i}").isNull() | (F.col(f"_lt{i}") < F.col("_last_t"))
        carry = F.col(f"_ca{i}")
        lastb.append(F.when(trailing & carry.isNotNull() & _in_range(value_of(carry), lo, hi), carry)
                      .otherwise(F.col(f"_li{i}")).alias(f"_lb{i}"))
    summary = summary.select("*", *lastb)
    specs_b = [(f"_cb{i}", f"_lb{i}", "earlier") for i, _, _ in ruled]
    if specs_b:
        summary = _carries(summary, frame, specs_b)

    carry_cols = [s[0] for s in specs_a] + [s[0] for s in specs_b]
    df = _join_carries(frame, summary, carry_cols)
    wd = _chunk_window(frame, descending=True)
    base = [c for c in frame.df.columns]
    filled = [F.coalesce(F.last(frame.col(i, source), ignorenulls=True).over(wd), F.col(f"_ca{i}"))
              .alias(frame.col(i, "b")) for i in range(n)]
    df = df.select(*base, *filled, *[f"_cb{i}" for i, _, _ in ruled])

    wa = _chunk_window(frame, descending=False)
    rules = {i: (lo, hi) for i, lo, hi in ruled}
    out = []
    for i in range(n):
        b = F.col(frame.col(i, "b"))
        if i in rules:
            lo, hi = rules[i]
            valid = F.when(_in_range(value_of(b), lo, hi), b)
            out.append(F.coalesce(F.last(valid, ignorenulls=True).over(wa), F.col(f"_cb{i}"),
                                  default).alias(frame.col(i, "r")))
        else:
            out.append(b.alias(frame.col(i, "r")))
    df = df.select(*base, *[frame.col(i, "b") for i in range(n)], *out)
    return frame.with_df(df)


def null_default(frame: SensorFrame, source: str = "v") -> SensorFrame:
    """Ruled cells that are empty read as the default, without fill or range check."""
    df = frame.df.select("*", *[F.coalesce(F.col(frame.col(i, source)), F.lit(float(frame.settings.default)))
                                .alias(frame.col(i, "z")) for i, _, _ in frame.ruled()])
    return frame.with_df(df)
