"""Feed schemas, readers, writers and staging loads."""

from .readers import Feeds, read_csv_delimited, read_csv_typed, read_csv_untyped, read_typed

__all__ = [
    "Feeds",
    "read_csv_delimited",
    "read_csv_typed",
    "read_csv_untyped",
    "read_typed",
]
