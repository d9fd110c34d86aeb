"""Discovery of the runnable jobs: every public ``job(spark, data_dir, ...)`` function."""

from __future__ import annotations

import importlib
import inspect

JOB_MODULES = [
    "quotesense.plans.prices", "quotesense.plans.index", "quotesense.plans.sentiment",
    "quotesense.plans.insights", "quotesense.plans.news_prices", "quotesense.plans.reports",
    "quotesense.plans.quality", "quotesense.plans.monitoring", "quotesense.plans.ingest",
    "quotesense.plans.sectors", "quotesense.plans.decisions", "quotesense.plans.features",
    "quotesense.plans.storage", "quotesense.plans.models", "quotesense.plans.generate",
    "quotesense.streaming.etl", "quotesense.streaming.live", "quotesense.streaming.stateful",
    "quotesense.streaming.alerts", "quotesense.streaming.storage", "quotesense.streaming.dashboard",
]


def available_jobs() -> dict:
    """Name -> function for every function whose first parameters are (spark, data_dir)."""
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module_name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs
