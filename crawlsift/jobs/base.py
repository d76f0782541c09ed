"""Shared job helpers for validating arguments and naming run folders."""

import time


def require_folders(
    command: str, input_folder: str | None, output_folder: str | None
) -> None:
    """Raise ValueError with the usage text unless both folders are given."""
    if not input_folder or not output_folder:
        raise ValueError(f"Usage: crawlsift {command} <input folder> <output folder>")


def start_time_millis() -> int:
    return time.time_ns() // 1_000_000
