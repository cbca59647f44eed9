"""Command line: validate the visible warehouse; exit 1 when any table fails.

    python -m clinlake.plans.validate --data /data/lake
"""

from __future__ import annotations

import argparse
import sys

from clinlake import jobs
from clinlake.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Validate the visible warehouse tables.")
    parser.add_argument("--data", required=True, help="folder of the stored tables and the load log")
    args = parser.parse_args(argv)
    rows = jobs.validation_report(build_session(), args.data).collect()
    for row in rows:
        print("  ".join(f"{k}={v}" for k, v in row.asDict().items()))
    return int(not all(row["status"] == "PASSED" for row in rows))


if __name__ == "__main__":
    sys.exit(main())
