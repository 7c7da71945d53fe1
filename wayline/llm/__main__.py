"""CLI for the corpus operators: ``python -m wayline.llm PLAN DATA_DIR OUTPUT_FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from wayline.llm.plans import PLANS
from wayline.session import build_session
from wayline.storage import write_table


def main(arguments: Sequence[str] | None = None) -> None:
    """Apply one corpus operator to the documents of a data folder, and store the result under the plan's name."""
    plans_by_name = {plan.__name__: plan for plan in PLANS}
    parser = argparse.ArgumentParser(
        prog="python -m wayline.llm",
        description=inspect.getdoc(main),
        epilog="\n".join(
            f"{name}: {inspect.getdoc(plan)}" for name, plan in plans_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "plan", choices=plans_by_name, metavar="plan", help="one of those listed below"
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_folder")
    args = parser.parse_args(arguments)
    result = plans_by_name[args.plan](
        build_session(f"wayline {args.plan}"), args.data_dir
    )
    write_table(result, args.output_folder, args.plan)


if __name__ == "__main__":
    main()
