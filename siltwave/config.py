"""Parameters of the cleaning and publishing jobs, with the defaults they were designed for."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Device ids processed when no other list is given.
DEFAULT_DEVICES: tuple[int, ...] = (7, 8, 9, 10)

# Hours added to device-clock times before bucketing and labelling (a fixed shift, not a time zone).
SHIFT_HOURS = 8

# Root key of the published document tree.
ROOT = "Tanks"

# Valid range of each ruled soil sensor, both bounds valid: (description, minimum, maximum).
RANGE_RULES: tuple[tuple[str, float, float], ...] = (
    ("Soil - Temperature", -10.0, 60.0),
    ("Soil - PH", 0.0, 14.0),
    ("Soil - Moisture", 0.0, 155.0),
    ("Soil - EC", 0.0, 1023.0),
    ("Soil - Nitrogen", 0.0, 300.0),
    ("Soil - Potassium", 0.0, 300.0),
    ("Soil - Phosphorus", 0.0, 300.0),
)

SCOPES = ("device", "global")


@dataclass(frozen=True)
class Settings:
    """Everything a run can vary.

    devices: allow-list of device ids, or None for every device.
    scope: 'device' fills each device's series on its own; 'global' treats all
        wide rows as one series ordered by name, id and time, so values cross
        device boundaries.
    chunk: width of the contiguous time slices the fills work in, as a Spark
        interval string; None uses the hour bucket, which lets the hourly
        rollup reuse the fills' partitioning.  Results do not depend on it;
        a finer one suits devices that send millions of messages an hour.
    default: value a ruled cell takes when no earlier valid value exists.
    digits: decimals kept when documents are serialised.
    """

    devices: tuple[int, ...] | None = DEFAULT_DEVICES
    shift_hours: int = SHIFT_HOURS
    scope: str = "device"
    chunk: str | None = None
    rules: tuple[tuple[str, float, float], ...] = RANGE_RULES
    default: float = 0.0
    root: str = ROOT
    digits: int = 1

    def __post_init__(self):
        if self.scope not in SCOPES:
            raise ValueError(f"scope must be one of {SCOPES}, got {self.scope!r}")
        if self.devices is not None:
            object.__setattr__(self, "devices", tuple(int(d) for d in self.devices))

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)

    def rule_for(self, description: str) -> tuple[float, float] | None:
        for name, lo, hi in self.rules:
            if name == description:
                return lo, hi
        return None
