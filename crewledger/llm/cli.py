"""Command-line interface: ``python -m crewledger.llm JOB --source FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from crewledger.llm.backoff import perplexity_report
from crewledger.llm.contamination import contamination_report
from crewledger.llm.exact_copies import exact_copy_report
from crewledger.llm.near_copies import near_copy_report
from crewledger.llm.packing import packing_report
from crewledger.llm.quality import quality_report
from crewledger.llm.repeats import repeat_report
from crewledger.llm.sharding import shard_manifest
from crewledger.llm.token_files import token_file_report
from crewledger.session import build_session

JOBS = {
    "quality": quality_report,
    "perplexity": perplexity_report,
    "exact_copies": exact_copy_report,
    "near_copies": near_copy_report,
    "repeats": repeat_report,
    "contamination": contamination_report,
    "packing": packing_report,
    "token_files": token_file_report,
    "shards": shard_manifest,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job with its default parameters and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="crewledger.llm", description="Run a corpus job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
        path_options = {
            "source": "holds documents.parquet",
            "output": "a new folder for the result",
        }
        if "target" in inspect.signature(job).parameters:
            path_options["target"] = "a new folder for the files that the job writes"
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="FOLDER", help=help_text
            )
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("output")
    job(build_session(), **options).write.parquet(output_path)
