"""Run one corpus job on a folder of Parquet tables and write its result."""

import argparse

from grantcast.llm import jobs
from grantcast.session import build_session
from grantcast.storage import publish_table

JOBS = {
    job.__name__: job
    for job in (
        jobs.top_inner_products,
        jobs.near_duplicate_classes,
        jobs.quality_scores,
        jobs.quality_verdicts,
        jobs.source_mix,
        jobs.token_counts,
        jobs.archive_pages,
        jobs.personal_data_report,
        jobs.formatted_chats,
        jobs.token_digests,
    )
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser("grantcast.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    extra_args = [args.output_dir] if job is jobs.archive_pages else []
    result_df = job(build_session(), args.data_dir, *extra_args)
    publish_table(result_df, f"{args.output_dir}/{args.job}").show()


if __name__ == "__main__":
    main()
