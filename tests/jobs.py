"""Look up a job function of the library by its query name."""

from uptake.plans import (
    adoption_jobs,
    code_jobs,
    comparison_jobs,
    detection_jobs,
    estimate_jobs,
    evaluation_jobs,
    export_jobs,
    insight_jobs,
    report_jobs,
    stream_jobs,
)

MODULES = [adoption_jobs, code_jobs, comparison_jobs, detection_jobs, estimate_jobs, evaluation_jobs, export_jobs,
           insight_jobs, report_jobs, stream_jobs]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
