"""Column expressions for parsing and matching capture, extract and load marker paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, length, lit, substr, substring_index

CAPTURE_SUFFIX = ".pcap"
EXTRACT_SUFFIX = ".txt"


def file_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the part of a path before the last slash, or an empty string if it has no slash."""
    return left(path, length(path) - length(file_name(path)) - 1)


def join_path(folder: str, name: Column) -> Column:
    """Build the path of the file ``name`` in ``folder``."""
    return concat(lit(folder.rstrip("/") + "/"), name)


def probe_name(path: Column) -> Column:
    """Extract the source probe's name, which is the file name up to the first underscore."""
    return substring_index(file_name(path), "_", 1)


def _is_in_folder(path: Column, folder: str) -> Column:
    # The prefix check is logically redundant, but enables Parquet predicate pushdown.
    folder = folder.rstrip("/")
    return path.startswith(folder + "/") & (folder_name(path) == folder)


def _is_hidden(path: Column) -> Column:
    return file_name(path).startswith(".")


def is_capture(path: Column, folder: str) -> Column:
    """Match a path against the glob ``folder/*.pcap``, excluding subfolders and dotfiles."""
    return (
        _is_in_folder(path, folder) & path.endswith(CAPTURE_SUFFIX) & ~_is_hidden(path)
    )


def is_extract(path: Column, folder: str) -> Column:
    """Match a path against the glob ``folder/*.txt``, excluding subfolders and dotfiles."""
    return (
        _is_in_folder(path, folder) & path.endswith(EXTRACT_SUFFIX) & ~_is_hidden(path)
    )


def is_marker(path: Column, folder: str) -> Column:
    """Check whether a path is a dotfile in the extract folder; ``.NAME`` marks NAME as loaded."""
    return _is_in_folder(path, folder) & _is_hidden(path)


def marker_target_name(marker_path: Column) -> Column:
    """Return the file name of the extract that a load marker refers to."""
    return substr(file_name(marker_path), lit(2))


def extract_name(capture_path: Column) -> Column:
    """Return the file name of the extract generated from a capture."""
    return concat(file_name(capture_path), lit(EXTRACT_SUFFIX))
