"""statewright: rebuild tables from change-data-capture logs with PySpark.

A change log holds one row per captured event with the envelope
``id, op, ts, data, set``: ``data`` is the full image written by a create,
``set`` the fields an update changed.  From such logs the package builds the
current state of every record (SCD Type 1), its full versioned history
(SCD Type 2), point-in-time and interval joins between related record types,
a denormalised timeline per parent record, and the value transactions implied
by changes of balances.

Everything is expressed with DataFrame operators, aggregates and window
functions, so Catalyst plans it and the same code runs on a laptop or on a
cluster.  Records that carry a large share of all events are split into
time chunks and scanned in parallel (see ``statewright.operators.scan``).
"""

from statewright.spec import BANKING, DomainSpec

__all__ = ["BANKING", "DomainSpec"]
