"""Every job by name, each a function of (spark, tables_dir).

A job is a function ``<name>_job`` in one of the modules below.  Used by the
command line (``python -m payrecon``) and the tests.
"""

from __future__ import annotations

from payrecon.plans import (admission, dispatch, gateway, history, ledger, lifecycle,
                            masterdata, pos, positions, queue, reports, settlement, writeback)
from payrecon.sources import tables
from payrecon.streaming import callbacks as s_callbacks
from payrecon.streaming import deadlines as s_deadlines
from payrecon.streaming import dispatch as s_dispatch
from payrecon.streaming import lifecycle as s_lifecycle
from payrecon.streaming import log_ingest as s_log_ingest
from payrecon.streaming import receipts as s_receipts

_MODULES = (admission, dispatch, gateway, history, ledger, lifecycle, masterdata, pos, queue,
            reports, positions, settlement, writeback, tables, s_callbacks, s_deadlines, s_dispatch, s_lifecycle,
            s_log_ingest, s_receipts)

JOBS = {name.removesuffix("_job"): job for module in _MODULES for name, job in vars(module).items()
        if name.endswith("_job") and job.__module__ == module.__name__}
