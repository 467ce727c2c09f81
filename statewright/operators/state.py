"""Record state from change events: distinct events, current state, versions.

State rule: the ``data`` of a record's first event (empty if null), then the
non-null ``set`` fields of every event so far, applied in ``(ts, seq)`` order.
Later ``data`` images and ``op`` do not change the state; ``""`` and ``0`` are
values like any other.  An explicit null in a patch leaves the field as it was.

* ``distinct_events`` keeps one row per captured event: the earliest-arriving
  copy.
* ``current_state`` (Type 1) is an aggregate: per field, the value of the last
  event that set it.  ``max_by`` aggregates partially before the shuffle, so a
  hot record is pre-reduced on every map task.
* ``versions`` (Type 2) is an ordered scan (``operators.scan``): one version
  per event with the state after it and its validity interval.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statewright.functions.payload import Field, sorted_json, state_fields, text_map
from statewright.functions.time import sentinel, ts_millis, ts_second
from statewright.operators.scan import CHUNK, Fill, Skew, hot_keys, in_chunks, ordered_scan
from statewright.session import prepare
from statewright.sources.logs import read_log
from statewright.spec import DomainSpec

ORDER = ["ts", "seq"]


def distinct_events(log: DataFrame, by_record: bool = False) -> DataFrame:
    """One row per captured event: the copy with the earliest ``ingested_at``.

    Replayed rows are identical copies; redelivered rows repeat an event with
    a later ``ingested_at``.  Either way the first arrival counts.  Copies share
    ``id``, ``ts`` and ``seq``.  Rows are dealt out by all three, which is
    balanced whatever the record.  With ``by_record`` they are dealt out by
    ``id`` and sorted in record order, so a scan of each record that follows
    needs neither another exchange nor another sort.
    """
    event = ["id", *[c for c in CHUNK if c in log.columns], "ts", "seq"]
    if by_record:
        log = log.repartition("id")
    w = Window.partitionBy(*event).orderBy(*(["ingested_at"] if "ingested_at" in log.columns else ["seq"]))
    return (
        log.withColumn("_rn", F.row_number().over(w))
        .withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy(*event)))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


@dataclass
class Domain:
    """A record type's distinct events with their unified state schema."""

    spec: DomainSpec
    raw: DataFrame
    events: DataFrame
    fields: list[Field]
    skew: Skew
    # The same events dealt out by record, for scans in which no record is split.
    by_record: DataFrame | None = None

    @property
    def name(self) -> str:
        return self.spec.domain

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @cached_property
    def _hot(self) -> DataFrame | None:
        return hot_keys(self.raw.select("id", *ORDER), "id", ORDER, self.skew)

    def hot(self) -> DataFrame | None:
        """Records with enough raw rows to be split, counted once; copies count, which only affects speed."""
        return self._hot

    def to_scan(self) -> DataFrame:
        """The distinct events as an ordered scan needs them: by record, or by chunk where a record is split.

        Copies of an event fall into the same chunk, so they are removed there, without an exchange of their own.
        """
        hot = self.hot()
        if self.by_record is None:
            return self.events
        if hot is None:
            return self.by_record
        return distinct_events(in_chunks(self.raw, "id", hot).repartition("id", *CHUNK))

    def state_cols(self, prefix: str = "") -> dict[str, Column]:
        return {f.name: F.col(prefix + f.name) for f in self.fields}

    def state_json(self, prefix: str = "") -> Column:
        return sorted_json(self.state_cols(prefix))

    def state_map(self, prefix: str = "") -> Column:
        return text_map({f.name: (F.col(prefix + f.name), f.dtype) for f in self.fields})

    def link_cols(self, keys=("card_id", "savings_account_id")) -> list[Column]:
        names = set(self.field_names)
        return [(F.col(k) if k in names and k in self.spec.link_keys else F.lit(None).cast("string")).alias(k) for k in keys]


def domain_from_log(spec: DomainSpec, log: DataFrame, skew: Skew | None = None) -> Domain:
    """Wrap a log DataFrame (any source with the envelope) as a ``Domain``.

    The column that ``spec.record_key`` names identifies records; it is called ``id`` from here on.
    """
    if spec.record_key != "id":
        log = log.withColumn("id", F.col(spec.record_key))
    for payload in ("data", "set"):
        if payload not in log.columns:
            log = log.withColumn(payload, F.lit(None).cast("struct<>"))
    return Domain(spec, log, distinct_events(log), state_fields(log), skew or Skew(), distinct_events(log, by_record=True))


def load_domain(spark: SparkSession, root: str, spec: DomainSpec) -> Domain:
    """Read a record type's log from ``root`` and wrap it as a ``Domain``."""
    prepare(spark)
    return domain_from_log(spec, read_log(spark, root, spec), Skew.from_session(spark))


def current_state(dom: Domain, events: DataFrame | None = None, also: list[Column] = ()) -> DataFrame:
    """Type 1: one row per record with ``id, last_ts, last_seq`` and the state after its last event.

    ``also`` names further aggregates over a record's events.
    """
    ev = dom.events if events is None else events
    order = F.struct(*ORDER)
    aggs = [F.max(order).alias("_last")]
    for f in dom.fields:
        if f.in_data:
            aggs.append(F.min_by(f.data_col, order).alias(f"_d_{f.name}"))
        if f.in_set:
            aggs.append(F.max_by(f.set_col, F.when(f.set_col.isNotNull(), order)).alias(f"_s_{f.name}"))
    g = ev.groupBy("id").agg(*aggs, *also)
    cols = [F.col("id"), F.col("_last.ts").alias("last_ts"), F.col("_last.seq").alias("last_seq")]
    for f in dom.fields:
        parts = ([F.col(f"_s_{f.name}")] if f.in_set else []) + ([F.col(f"_d_{f.name}")] if f.in_data else [])
        cols.append(F.coalesce(*parts).alias(f.name) if len(parts) > 1 else parts[0].alias(f.name))
    return g.select(*cols, *g.columns[1 + len(aggs) :])


def versions(
    dom: Domain,
    events: DataFrame | None = None,
    *,
    before: bool = False,
    millis: bool = False,
    split: bool = True,
    fields: list[str] | None = None,
) -> DataFrame:
    """Type 2: one version per event with the state after it.

    Columns: the event's columns, ``event_no``, ``prev_ts``, ``next_ts``,
    ``next_seq``, the state fields (and ``<field>__before`` with ``before``),
    ``eff_from`` (ts cut to seconds, or kept to milliseconds with ``millis``),
    ``eff_to`` (the next version's ``eff_from``, else 2999-12-31) and
    ``is_current``.  ``fields`` limits the state to some fields.
    """
    hot = dom.hot() if split else None
    if events is None:
        events = dom.to_scan() if split else dom.events if dom.by_record is None else dom.by_record
    chosen = [f for f in dom.fields if fields is None or f.name in fields]
    fills = [Fill(f.name, f.set_col, f.data_col if f.in_data else None) for f in chosen]
    v = ordered_scan(
        events, "id", ORDER, fills, hot, before=before, position="event_no", neighbours=("ts", "seq")
    )
    start = ts_millis if millis else ts_second
    return (
        v.drop("prev_seq")
        .withColumn("eff_from", start("ts"))
        .withColumn("eff_to", F.coalesce(start("next_ts"), sentinel()))
        .withColumn("is_current", F.col("next_ts").isNull().cast("int"))
    )
