"""Jobs that publish sets of tables.

Each job reads the tables under ``root``, writes its results as Parquet under ``out`` (one
folder per table; by default in a fresh work folder) and returns its main table as stored.
Tables that build on others are computed from the stored ones.  Writes overwrite, so
rerunning a job replaces its tables; ``landing_ingest`` and ``payload_schema_changes`` add
to what they stored and pass over what they have, so a rerun over the same files adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.operators import events as ev_ops
from statewright.operators import joins as j_ops
from statewright.operators import ownership as own_ops
from statewright.operators import quality as q_ops
from statewright.operators import transactions as tx_ops
from statewright.operators.shortening import changed_states, shortened_log
from statewright.operators.star import transaction_facts
from statewright.operators.state import Domain, current_state, domain_from_log, load_domain, versions
from statewright.plans import queries as q
from statewright.plans.tables import write_table
from statewright.session import has_data_files, stored, work_folder
from statewright.sources import landing, open_schema
from statewright.sources.logs import read_log, read_table
from statewright.sources.parts import finished, read_parts
from statewright.spec import BANKING, LINK_KEYS


def _store(spark: SparkSession, df: DataFrame, out: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    return spark.read.parquet(write_table(df, out, name, partition_by))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def discover_change_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``<type>_events``: each log flattened to one column per payload field, in record and time order."""
    out, parts = out or work_folder(spark, "discovered"), []
    for spec in BANKING:
        dom = load_domain(spark, root, spec)
        v = versions(dom, fields=[]).select(*dom.events.columns, "event_no", *ev_ops.payload_json(dom.raw))
        flat = ev_ops.flatten(v, keep=("id", "op", "ts", "seq", "ingested_at", "event_no", "data_json", "set_json"))
        table = _store(spark, flat.orderBy("id", "ts", "seq"), out, f"{spec.domain}_events")
        parts.append(table.select(F.lit(spec.domain).alias("domain"), "id", "op", "ts", "seq", "dt", F.col("event_no").cast("long").alias("event_no"), "data_json", "set_json"))
    return _union(parts)


def current_state_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``current_<type>`` for the three record types, and the joined view ``current_joined``."""
    out, sides = out or work_folder(spark, "current"), []
    for spec, prefix, record in zip(BANKING, ("acc_", "card_", "sav_"), ("acc_id", "card_rec_id", "sav_id")):
        dom = load_domain(spark, root, spec)
        table = _store(spark, current_state(dom), out, f"current_{spec.domain}")
        sides.append(j_ops.prefixed(table, prefix, record, ["last_ts", *dom.field_names]))
    acc, cards, savings = sides
    joined = j_ops.link_join(acc, cards, "acc_card_id", "card_card_id")
    return _store(spark, j_ops.link_join(joined, savings, "acc_savings_account_id", "sav_savings_account_id"), out, "current_joined")


def history_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``<type>_history`` for the three record types, and the pairs of account and child versions that start together."""
    out, tables, parts = out or work_folder(spark, "histories"), {}, []
    for spec in BANKING:
        dom = load_domain(spark, root, spec)
        v = versions(dom).select("id", "seq", "ts", "eff_from", "eff_to", "is_current", *dom.field_names)
        tables[spec.domain] = table = _store(spark, v, out, f"{spec.domain}_history", ["is_current"])
        parts.append(
            table.select(
                F.lit(spec.domain).alias("domain"), "id", "seq", "eff_from", "eff_to", "is_current", *dom.link_cols(), dom.state_json().alias("state_json")
            )
        )
    for (child, name), key in zip((("cards", "card"), ("savings_accounts", "savings")), LINK_KEYS):
        write_table(j_ops.same_start_pairs(tables["accounts"], tables[child], key), out, f"same_start_{name}_pairs")
    return _union(parts)


def transaction_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``transactions``, their ``transaction_summary``, ``same_instant_groups`` and ``transaction_kinds``."""
    out = out or work_folder(spark, "transactions")
    acc, cards, sav = (load_domain(spark, root, s) for s in BANKING)
    tx = _store(spark, tx_ops.value_changes(cards).unionByName(tx_ops.value_changes(sav)), out, "transactions")
    owned = stored(spark, own_ops.owned_events(acc, cards, sav), "owned-events")
    write_table(own_ops.simultaneous_groups(owned), out, "same_instant_groups")
    write_table(own_ops.classify(own_ops.same_instant_groups(owned)), out, "transaction_kinds")
    return _store(spark, tx_ops.summarize(tx), out, "transaction_summary")


def event_quality_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``<type>_quarantine``: events breaking a capture rule, with their rules; ``<type>_clean``: all others."""
    out, parts = out or work_folder(spark, "quality"), []
    for spec in BANKING:
        dom = load_domain(spark, root, spec)
        events = stored(spark, q_ops.checked_events(dom), "checked-events")
        write_table(events.where("rules is null").drop("rules"), out, f"{spec.domain}_clean")
        table = _store(spark, events.where("rules is not null"), out, f"{spec.domain}_quarantine")
        parts.append(table.select(F.lit(spec.domain).alias("domain"), "seq", "id", "ts", F.explode("rules").alias("rule")))
    return _union(parts)


def clean_change_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``<type>_clean_log``: the log without replayed and redelivered copies, all columns kept, with the number of copies."""
    out, parts = out or work_folder(spark, "clean-logs"), []
    for spec in BANKING:
        dom = load_domain(spark, root, spec)
        table = _store(spark, dom.events.select(*dom.raw.columns, "copies"), out, f"{spec.domain}_clean_log")
        parts.append(
            table.select(
                F.lit(spec.domain).alias("domain"), "seq", "id", "op", "ts", F.col("ingested_at").alias("first_ingested_at"), F.col("copies").cast("long").alias("copies")
            )
        )
    return _union(parts)


def account_timeline(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``account_timeline``: every account at every change, with the card and savings account it links then."""
    return _store(spark, q.account_timeline(spark, root), out or work_folder(spark, "timeline"), "account_timeline")


def bitemporal_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``bitemporal_history``: every version with the time in which it was known."""
    return _store(spark, q.bitemporal_history(spark, root), out or work_folder(spark, "bitemporal"), "bitemporal_history")


def current_state_delta(spark: SparkSession, root: str, out: str | None = None, loads_ms: tuple[int, int] = q.DEFAULT_LOADS_MS) -> DataFrame:
    """``current_state_delta``: the export of records whose current state changed between two loads."""
    return _store(spark, q.current_state_delta(spark, root, loads_ms), out or work_folder(spark, "delta"), "current_state_delta")


def monthly_account_statements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``account_transactions``: every transaction with the account it belongs to; ``monthly_account_statements``: their summary."""
    out = out or work_folder(spark, "statements")
    table = _store(spark, _owned_transactions([load_domain(spark, root, s) for s in BANKING]).where("owner_id is not null").withColumnRenamed("owner_id", "acc_id"), out, "account_transactions")
    return _store(spark, tx_ops.monthly_statements(table), out, "monthly_account_statements")


def _owned_transactions(domains: list[Domain], known: list[DataFrame | None] = (None, None, None)) -> DataFrame:
    """Transactions with their owners; ``known`` are versions of the three record types with the values before each event."""
    (acc, *children), (acc_v, *child_v) = domains, known
    runs = own_ops.account_links(acc, acc_v)
    return _union([own_ops.owned_value_changes(child, runs[key], key, v).drop(key) for child, key, v in zip(children, LINK_KEYS, child_v)])


def transaction_star_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``<type>_dimension``: every version of each record; ``transaction_facts``: transactions with keys to the versions in force."""
    out, domains, known, dimensions = out or work_folder(spark, "star"), [load_domain(spark, root, s) for s in BANKING], [], []
    for dom in domains:
        watched = [f"{f}__before" for f in (*dom.spec.link_keys, tx_ops.VALUE_FIELD.get(dom.name)) if f in dom.field_names]
        columns = ["seq", "id", "ts", "next_ts", "eff_from", "eff_to", "is_current", *dom.field_names]
        v = stored(spark, versions(dom, before=True).select(*columns, "data", *watched), "versions")
        known.append(v)
        dimensions.append(_store(spark, v.select(*columns), out, f"{dom.name}_dimension"))
    return _store(spark, transaction_facts(_owned_transactions(domains, known), *dimensions, domains[0].skew), out, "transaction_facts")


def shortened_change_logs(spark: SparkSession, root: str, out: str | None = None, cutoff_ms: int = q.DEFAULT_AS_OF_MS) -> DataFrame:
    """``<type>_short_log``: the log with one create for each record's events before the cut-off.

    Raises ``ValueError`` if a stored log gives any record another current state than the full one.
    """
    out, parts = out or work_folder(spark, "short-logs"), []
    for spec in BANKING:
        dom = load_domain(spark, root, spec)
        table = _store(spark, shortened_log(dom, cutoff_ms), out, f"{spec.domain}_short_log")
        if not changed_states(dom, domain_from_log(spec, table, dom.skew)).isEmpty():
            raise ValueError(f"the shortened log of {spec.domain} changes current states")
        parts.append(table.select(F.lit(spec.domain).alias("domain"), "seq", "id", "op", "ts", *ev_ops.payload_json(table)))
    return _union(parts)


def open_field_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``open_field_history``: which value each field of the landed records had when."""
    return _store(spark, q.open_field_history(spark, root), out or work_folder(spark, "fields"), "open_field_history")


def payload_schema_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New fields and widened types in the landed files; ``out`` keeps the merged schema, so a rerun reads new files only."""
    store = f"{out or work_folder(spark, 'schema')}/payload_schema"
    open_schema.add_files(spark, read_table(spark, root, "change_files"), store, max(finished(spark, f"{store}/files"), default=-1) + 1)
    return open_schema.schema_changes(read_parts(spark, f"{store}/types"))


def landing_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``<type>_log``: change logs from landed JSON files; ``landed_events``: the same with whole payloads; ``quarantine``.

    Events are typed with the schema of the matching log table, keep their earliest landing
    as ``ingested_at`` and have a hash of the event itself as ``seq``.  Events already
    published under ``out`` are passed over, wherever their file lies now.
    """
    out = (out or work_folder(spark, "landing")).rstrip("/")
    parsed = stored(spark, landing.parse_files(read_table(spark, root, "change_files")), "parsed-files")
    write_table(parsed.where(~F.col("valid")).select("path", "domain", "reason", "landed_at"), out, "quarantine")
    events = landing.distinct_events(parsed).withColumn("seq", F.xxhash64("domain", "id", "op", "ts", "is_create", "payload_json"))
    events = stored(spark, events, "landed-events")

    def add(rows: DataFrame, name: str, known: list[str]) -> DataFrame:
        path = f"{out}/{name}"
        if has_data_files(spark, path):
            # The join puts its keys first; all files of a table keep one order of columns.
            rows = rows.join(spark.read.parquet(path).select(*known), known, "left_anti").select(*rows.columns)
        rows.write.mode("append").parquet(path)
        return spark.read.parquet(path)

    for spec in BANKING:
        schema = read_log(spark, root, spec).schema
        typed = events.where(F.col("domain") == spec.domain).select(
            "id",
            "op",
            "ts",
            F.when(F.col("is_create"), F.from_json("payload_json", schema["data"].dataType)).alias("data"),
            F.when(~F.col("is_create"), F.from_json("payload_json", schema["set"].dataType)).alias("set"),
            "seq",
            F.col("landed_at").alias("ingested_at"),
        )
        add(typed, f"{spec.domain}_log", ["id", "ts", "seq"])
    columns = ["domain", "id", "op", "ts", "is_create", "payload_json", "path", "landed_at"]
    return add(events.select(*columns, "seq"), "landed_events", ["domain", "id", "ts", "seq"]).select(*columns)
