"""Data model: metric families, topics, alert rules and window settings."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# The five measures of a wide sample, in export column order.
MEASURES = ("cpu_pct", "mem_pct", "net_in", "net_out", "disk_io")

# Columns of the wide sample export, in file order.
WIDE_COLUMNS = ("ts", "server_id") + MEASURES


@dataclass(frozen=True)
class Family:
    """One metric family: its name, its message topic and the measures it carries."""

    name: str
    topic: str
    measures: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """Columns of the family's landed file, in file order."""
        return ("ts", "server_id") + self.measures


# The four families and their topics, as the producer splits a wide sample.
CPU = Family("cpu", "topic-cpu", ("cpu_pct",))
MEM = Family("mem", "topic-mem", ("mem_pct",))
NET = Family("net", "topic-net", ("net_in", "net_out"))
DISK = Family("disk", "topic-disk", ("disk_io",))

FAMILIES = (CPU, MEM, NET, DISK)
FAMILY_BY_NAME = {f.name: f for f in FAMILIES}
FAMILY_BY_TOPIC = {f.topic: f for f in FAMILIES}

# Table names of the landed family files.
LANDED_TABLE = {f.name: f"{f.name}_landed" for f in FAMILIES}


@dataclass(frozen=True)
class SlidingWindow:
    """Half-open windows ``[start, start + size)`` starting every ``slide``, aligned to the epoch."""

    size_seconds: int = 30
    slide_seconds: int = 10

    @property
    def size(self) -> str:
        return f"{self.size_seconds} seconds"

    @property
    def slide(self) -> str:
        return f"{self.slide_seconds} seconds"


DEFAULT_WINDOW = SlidingWindow()


@dataclass(frozen=True)
class AlertRule:
    """Two aggregated measures, two thresholds and three labels.

    A window breaches a measure when its rounded value is strictly greater than
    the threshold. Both breached gives ``both_label``, only the first
    ``first_label``, only the second ``second_label``; otherwise, or when either
    value is null, the label is the empty string.
    """

    first: str
    second: str
    first_threshold: Decimal
    second_threshold: Decimal
    both_label: str
    first_label: str
    second_label: str

    def with_thresholds(self, first: Decimal | float | str, second: Decimal | float | str) -> "AlertRule":
        return AlertRule(
            self.first,
            self.second,
            Decimal(str(first)),
            Decimal(str(second)),
            self.both_label,
            self.first_label,
            self.second_label,
        )

    @property
    def labels(self) -> tuple[str, str, str, str]:
        return (self.both_label, self.first_label, self.second_label, "")


# CPU/memory thresholds and labels of the CPU/memory report.
CPU_MEM_RULE = AlertRule(
    first="avg_cpu",
    second="avg_mem",
    first_threshold=Decimal("90.73"),
    second_threshold=Decimal("77.73"),
    both_label="High CPU + Memory stress",
    first_label="CPU spike suspected",
    second_label="Memory saturation suspected",
)

# Network-in/disk thresholds and labels of the network/disk report.
NET_DISK_RULE = AlertRule(
    first="max_net_in",
    second="max_disk_io",
    first_threshold=Decimal("4672.74"),
    second_threshold=Decimal("4519.4"),
    both_label="Network flood + Disk thrash suspected",
    first_label="Possible DDoS",
    second_label="Disk thrash suspected",
)

# Clock text before which the network/disk report drops windows by default.
NET_DISK_CUTOFF = "20:54:00"

# The date that clock-only sample times are placed on.
ANCHOR_DATE = "1970-01-01"
