"""Helpers for reading report output without Spark."""

from pathlib import Path

import pandas as pd


def read_report(report_dir: Path) -> pd.DataFrame:
    """Read and concatenate a directory's CSV files, each with a header row, in filename order."""
    parts = (
        pd.read_csv(path, keep_default_na=False, na_values=[""])
        for path in sorted(report_dir.glob("*.csv"))
    )
    return pd.concat(parts, ignore_index=True)
