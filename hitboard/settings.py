"""Settings for the daily report job, loaded from a TOML file or a mapping."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields

from hitboard.analytics.report import DEFAULT_N
from hitboard.sinks.report_files import FORMATS

LOCAL_SETTINGS_PATH = "conf/report.toml"
PACKAGED_SETTINGS = {"n": 5}


class SettingsError(ValueError):
    """Raised when the settings are invalid or can't be loaded."""


@dataclass(frozen=True)
class ReportSettings:
    """Input, ranking and output settings for the report job.

    ``location`` is a file, directory, glob pattern or URI, or a list of them. If ``output`` is unset, the report
    is printed. If ``rejects`` is unset, rejected lines are written to a new subdirectory of the shared directory.
    """

    location: str | Sequence[str]
    n: int = DEFAULT_N
    keep_statuses: Sequence[int] = ()
    drop_statuses: Sequence[int] = ()
    output: str | None = None
    output_format: str = "parquet"
    rejects: str | None = None

    def __post_init__(self) -> None:
        for name, is_valid, expected in (
            (
                "location",
                self.locations and all(map(_is_nonblank_string, self.locations)),
                "a path or a list of paths",
            ),
            ("n", _is_integer(self.n), "a whole number"),
            (
                "keep_statuses",
                _is_integer_sequence(self.keep_statuses),
                "a list of status codes",
            ),
            (
                "drop_statuses",
                _is_integer_sequence(self.drop_statuses),
                "a list of status codes",
            ),
            (
                "output",
                self.output is None or _is_nonblank_string(self.output),
                "a path",
            ),
            ("output_format", self.output_format in FORMATS, " or ".join(FORMATS)),
            (
                "rejects",
                self.rejects is None or _is_nonblank_string(self.rejects),
                "a path",
            ),
        ):
            if not is_valid:
                raise SettingsError(
                    f"setting {name!r} must be {expected}, not {getattr(self, name)!r}"
                )

    @property
    def locations(self) -> list[str]:
        return (
            list(self.location)
            if isinstance(self.location, (list, tuple))
            else [self.location]
        )

    @classmethod
    def from_mapping(cls, values: Mapping[str, object]) -> ReportSettings:
        known_keys = [field.name for field in fields(cls)]
        if unknown_keys := sorted(set(values) - set(known_keys)):
            raise SettingsError(
                f"unknown settings {unknown_keys}; the known ones are {known_keys}"
            )
        if "location" not in values:
            raise SettingsError(
                "setting 'location' is missing: name the log files to read"
            )
        return cls(**values)

    @classmethod
    def from_file(cls, path: str, **overrides: object) -> ReportSettings:
        """Load settings from a TOML file; ``overrides`` take precedence."""
        try:
            with open(path, "rb") as file:
                values = tomllib.load(file)
        except (OSError, ValueError) as error:
            raise SettingsError(f"cannot read settings from {path}: {error}") from error
        return cls.from_mapping(values | overrides)


def resolve_settings(
    local_toml: str | None, default_location: str | None = None, **overrides: object
) -> tuple[ReportSettings, str]:
    """Return the settings to use when none are specified, and their source: ``file`` or ``packaged``.

    ``local_toml`` is the content of ``LOCAL_SETTINGS_PATH`` in the working directory, if that file exists.
    It replaces the packaged settings entirely.
    """
    try:
        values, source = (
            (PACKAGED_SETTINGS, "packaged")
            if local_toml is None
            else (tomllib.loads(local_toml), "file")
        )
    except ValueError as error:
        raise SettingsError(
            f"cannot read settings from {LOCAL_SETTINGS_PATH}: {error}"
        ) from error
    defaults = {"location": default_location} if default_location else {}
    return ReportSettings.from_mapping(defaults | values | overrides), source


def _is_nonblank_string(value: object) -> bool:
    return isinstance(value, str) and bool(value.strip())


def _is_integer(value: object) -> bool:
    return isinstance(value, int) and not isinstance(value, bool)


def _is_integer_sequence(values: object) -> bool:
    return isinstance(values, (list, tuple)) and all(map(_is_integer, values))
