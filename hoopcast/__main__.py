"""Command-line entry point: `python -m hoopcast JOB --data DIR [--out DIR]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from hoopcast.jobs import JOBS
from hoopcast.models.specs import MODEL_TYPES
from hoopcast.schemas import LEAGUES
from hoopcast.session import build_session, local_settings
from hoopcast.sources.storage import Folder

MAX_DISPLAY_CHARS = 100

# Job-specific options, as job parameter -> (CLI flag, help text, `add_argument` kwargs).
JOB_OPTIONS = {
    "data_dir": ("--data", "folder of the input tables", {}),
    "features_dir": (
        "--features",
        "use these feature files, and their labels if any",
        {},
    ),
    "models_dir": ("--models", "the models/ folder of an earlier job", {}),
    "model_type": ("--model-type", "the kind of model", {"choices": MODEL_TYPES}),
    "test_share": (
        "--test-share",
        "share of the examples to hold out",
        {"type": float},
    ),
    "folds": ("--folds", "number of cross-validation folds", {"type": int}),
    "seed": ("--seed", "seed of the random choices", {"type": int}),
    "max_depth": ("--max-depth", "levels of a tree, at most 30", {"type": int}),
    "league": ("--league", "league of the listed teams", {"choices": LEAGUES}),
    "season": ("--season", "season in which the listed teams meet", {"type": int}),
    "team_ids": ("--teams", "ids of the teams to pair", {"type": int, "nargs": "+"}),
    "train": (
        "--no-training",
        "use only the models saved in --out",
        {"action": "store_false"},
    ),
    "stop_after": ("--stop-after", "stop once this stage is finished", {}),
    "tokenizer_path": ("--tokenizer", "file of the tokenizer to use", {}),
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in JOB_OPTIONS
    }
    for name, (flag, *_) in JOB_OPTIONS.items():
        if name in job_kwargs and name not in parameters:
            parser.error(f"{args.job} has no option {flag}")
        required = (
            name in parameters and parameters[name].default is inspect.Parameter.empty
        )
        if required and name not in job_kwargs:
            parser.error(f"{args.job} needs {flag}")
    if "out_dir" in parameters:
        job_kwargs["out_dir"] = args.out

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hoopcast").setLevel(logging.INFO)
    spark = build_session(local_settings(args.local) if args.local else None)
    result = job(spark, **job_kwargs)
    if args.out:
        result = (Folder(spark, args.out) / "results" / args.job).write_table(result)
    result.show(args.show, truncate=MAX_DISPLAY_CHARS)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in jobs.items()
    }
    help_entries = (f"  {name}\n      {summary}" for name, summary in summaries.items())
    parser = argparse.ArgumentParser(
        prog="hoopcast",
        description="Run one job on a folder of input tables.",
        epilog="\n".join(["jobs:", *help_entries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--out", help="folder for the job's files, and for its result as Parquet"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    job_params = {
        name for job in jobs.values() for name in inspect.signature(job).parameters
    }
    group = parser.add_argument_group(
        "options of the jobs", argument_default=argparse.SUPPRESS
    )
    for name, (flag, help_text, kwargs) in JOB_OPTIONS.items():
        if name in job_params:
            group.add_argument(flag, dest=name, help=help_text, **kwargs)
    return parser


if __name__ == "__main__":
    main()
