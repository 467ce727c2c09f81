"""Build all tables of the bank from one folder of JSON event files, unforeseen fields included.

The files are read and parsed once.  Fields come from the files themselves, so the tables
hold every field that any event has, not only those of the log tables.  A rerun over the
same files writes the same tables again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.operators.joins import link_join, prefixed
from statewright.operators.scan import Skew
from statewright.operators.state import current_state, versions
from statewright.operators.timeline import account_timeline
from statewright.functions.time import ts_second
from statewright.plans.tables import write_table
from statewright.session import prepare, stored
from statewright.sources import landing, open_schema
from statewright.spec import BANKING


def build(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """Write the warehouse of ``path, domain, body, landed_at`` rows under ``out``; returns the joined history.

    Tables: ``quarantine`` (invalid files with the reason), for each record type
    ``<type>_events``, ``current_<type>`` and ``<type>_history``, then ``current_joined``
    and ``account_timeline``.
    """
    prepare(spark)
    skew = Skew.from_session(spark)
    parsed = stored(spark, landing.parse_files(files), "parsed-files")
    write_table(parsed.where(~F.col("valid")).select("path", "domain", "reason", "landed_at"), out, "quarantine")
    events = stored(spark, landing.distinct_events(parsed), "landed-events")
    types = open_schema.top_fields(open_schema.first_types(parsed))
    logs = [open_schema.open_domain(s, events, types.get(s.domain, {}), skew) for s in BANKING]

    current = []
    for log in logs:
        dom, links = log.log, list(log.log.spec.link_keys)
        v = versions(dom)
        flat = v.select("id", "op", "ts", ts_second("ts").alias("dt"), F.col("seq").alias("path"), "event_no", *log.typed("data"), *log.typed("set"))
        write_table(flat, out, f"{dom.name}_events")
        history = v.select("id", F.col("seq").alias("path"), "ts", "eff_from", "eff_to", "is_current", *links, log.json(F.col).alias("state_json"))
        write_table(history, out, f"{dom.name}_history")
        write_table(current_state(dom).select("id", "last_ts", *links, log.json(F.col).alias("state_json")), out, f"current_{dom.name}")
        current.append(spark.read.parquet(f"{out}/current_{dom.name}"))

    columns = lambda df: [c for c in df.columns if c != "id"]
    acc, cards, savings = (prefixed(df, p, i, columns(df)) for df, p, i in zip(current, ("acc_", "card_", "sav_"), ("acc_id", "card_rec_id", "sav_id")))
    joined = link_join(link_join(acc, cards, "acc_card_id", "card_card_id"), savings, "acc_savings_account_id", "sav_savings_account_id")
    write_table(joined, out, "current_joined")

    line = account_timeline(*(log.log for log in logs), skew)
    state = lambda log, prefix: log.json(lambda name: F.col(prefix + name))
    line = line.select(
        "acc_id", "valid_from", "valid_to", "is_current", state(logs[0], "acc_").alias("acc_state_json"),
        "card_rec_id", F.when(F.col("card_rec_id").isNotNull(), state(logs[1], "card_")).alias("card_state_json"),
        "sav_id", F.when(F.col("sav_id").isNotNull(), state(logs[2], "sav_")).alias("sav_state_json"),
    )
    return spark.read.parquet(write_table(line, out, "account_timeline"))


def build_from_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Build the warehouse from the JSON files below ``<folder>/<record type>``."""
    return build(spark, landing.read_folder(spark, folder, [s.domain for s in BANKING]), out)
