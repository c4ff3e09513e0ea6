"""Lending-library analytics on Spark.

Every job answers for all members, books and channels in one distributed plan:
catalog search, loans and fines, reports, badges and levels, recommendations and
vector retrieval, metadata enrichment, the friend graph and chat, and data-quality
repair.  Jobs live in :mod:`lendwise.plans` (batch) and :mod:`lendwise.streaming`
(Structured Streaming); reusable building blocks live in :mod:`lendwise.operators`
and :mod:`lendwise.functions`; table readers and writers in :mod:`lendwise.sources`.
"""

from lendwise.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]


def _pickle_by_value() -> None:
    """Ship this package's functions inside task closures, so executors need no install."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
