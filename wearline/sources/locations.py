"""Input path configuration for jobs."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Locations:
    """A base folder of NAME.parquet tables, with optional path overrides.

    `models` overrides the folder for the saved_* tables, for example with a model bundle. `tables` maps
    individual tables to their own Parquet or raw text paths. `rejects` is the quarantine path for invalid
    lines in text readings. Every job also accepts a plain folder path instead of a `Locations`.
    """

    folder: str
    models: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    rejects: str | None = None

    @classmethod
    def of(cls, data: "Data") -> "Locations":
        return data if isinstance(data, cls) else cls(os.fspath(data))

    def path(self, table: str) -> str:
        folder = (
            self.models if self.models and table.startswith("saved_") else self.folder
        )
        return self.tables.get(table, f"{folder.rstrip('/')}/{table}.parquet").rstrip(
            "/"
        )


DataLocation = str | os.PathLike | Locations
