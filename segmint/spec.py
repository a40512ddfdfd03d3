"""Column catalogue and segmentation dimensions of the subscriber KPI preset.

Every operator in the package takes its column lists as arguments; this module
holds the one preset that describes the monthly subscriber KPI extract, so that
jobs and tests name columns in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

KEY = "user_id"

# Customer-experience rates, in the order the extract stores them.
CEX_RATES = (
    "cex_tel_per_call_avg",
    "cex_tel_per_call_max",
    "cex_tel_per_sec_avg",
    "cex_tel_per_sec_max",
    "cex_browse_per_dv_avg",
    "cex_browse_per_dv_max",
    "cex_browse_per_session_avg",
    "cex_browse_per_session_max",
    "cex_data_per_dv_avg",
)

THROUGHPUT = "avg_thp_dl_mbps"
USAGE_TOTALS = ("calls_sum", "data_records_sum", "LTE_data_records_sum", "data_volume_sum")
CONTRACT_COLUMNS = ("clv_agg", "magenta1", "streaming_streamon", "kuendigung3_12", "morpu_avg", "clv123")

# The 21 columns a KPI extract must have, in stored order.
REQUIRED_COLUMNS = (KEY, *CEX_RATES, THROUGHPUT, *USAGE_TOTALS, *CONTRACT_COLUMNS)

# All 23 columns of the extract as delivered (two of them are never used).
EXTRACT_COLUMNS = (
    KEY,
    *CEX_RATES,
    THROUGHPUT,
    *USAGE_TOTALS,
    "kek_4",
    "clv_agg",
    "magenta1",
    "streaming_streamon",
    "kuendigung3_12",
    "morpu_avg",
    "clv123",
    "high_val_cust",
)

# Rate rescaling factors: per 100 calls, per minute, per MiB.
RATE_FACTORS = {
    "cex_tel_per_call_avg": 100.0,
    "cex_tel_per_call_max": 100.0,
    "cex_tel_per_sec_avg": 60.0,
    "cex_tel_per_sec_max": 60.0,
    "cex_browse_per_dv_avg": 1024.0,
    "cex_browse_per_dv_max": 1024.0,
    "cex_data_per_dv_avg": 1024.0,
}

# Columns whose missing values take the column mean (throughput and usage totals).
IMPUTED_COLUMNS = (THROUGHPUT, "data_volume_sum", "calls_sum", "data_records_sum", "LTE_data_records_sum")

GIB = 1024.0**3
MIB = 1024.0**2

# The lifetime-value sentinel and its replacement.
CLV_SENTINEL = -1
CLV_SENTINEL_VALUE = 1

# Cancellation codes that get their own 0/1 flag.
CANCELLATION_COLUMN = "kuendigung3_12"
CANCELLATION_FLAGS = {"kuendigung3_12_3": 3, "kuendigung3_12_13": 13}

# Derived ratio columns.
CALLS_DATA_RATIO = "calls_data_ratio"
DATA_SESSIONS = "data_sessions"
LTE_RATIO = "lte_ratio"

# Columns of the prepared table, in output order (26).
PREPARED_COLUMNS = (
    KEY,
    *CEX_RATES,
    THROUGHPUT,
    "calls_sum",
    "data_records_sum",
    "LTE_data_records_sum",
    "data_volume_sum",
    *CONTRACT_COLUMNS,
    CALLS_DATA_RATIO,
    DATA_SESSIONS,
    LTE_RATIO,
    *CANCELLATION_FLAGS,
)

# Roles of the selected columns.
CPX_FEATURES = (
    "cex_tel_per_call_avg",
    "cex_tel_per_call_max",
    "cex_tel_per_sec_avg",
    "cex_browse_per_dv_avg",
    "cex_browse_per_dv_max",
    "cex_browse_per_session_avg",
    THROUGHPUT,
)
USAGE_FEATURES = ("calls_sum", "data_records_sum", "data_volume_sum", CALLS_DATA_RATIO, LTE_RATIO)
ALL_FEATURES = CPX_FEATURES + USAGE_FEATURES
DESCRIPTORS = ("magenta1", "streaming_streamon", "kuendigung3_12_3", "kuendigung3_12_13", "morpu_avg", "clv123")
CPX_CORRELATED = ("cex_tel_per_sec_max", "cex_browse_per_session_max", "cex_data_per_dv_avg")
USAGE_CORRELATED = ("LTE_data_records_sum", DATA_SESSIONS)

# The 24 selected columns: key, features, descriptors, correlated columns.
SELECTED_COLUMNS = (KEY, *ALL_FEATURES, *DESCRIPTORS, *CPX_CORRELATED, *USAGE_CORRELATED)

# Features that are clustered on their raw scale instead of ln(x + 1).
NOT_LOGGED = (THROUGHPUT, LTE_RATIO)

# Columns of the 23-column extract that are stored as integers.
INTEGER_KPIS = ("calls_sum", "data_records_sum", "LTE_data_records_sum", "data_volume_sum",
                "kek_4", "clv_agg", "magenta1", "streaming_streamon", "kuendigung3_12", "clv123",
                "high_val_cust")


@dataclass(frozen=True)
class Dimension:
    """A named view of the features: what is clustered, with which k, and what is profiled."""

    name: str
    features: tuple[str, ...]
    k: int
    profile: tuple[str, ...]

    @property
    def label(self) -> str:
        return f"cluster_{self.name}"


CPX = Dimension("cpx", CPX_FEATURES, 10, CPX_FEATURES + DESCRIPTORS + CPX_CORRELATED)
USAGE = Dimension("usage", USAGE_FEATURES, 10, USAGE_FEATURES + DESCRIPTORS + USAGE_CORRELATED)
ALL = Dimension("All", ALL_FEATURES, 20, ALL_FEATURES + DESCRIPTORS + CPX_CORRELATED + USAGE_CORRELATED)
# Contract descriptors are profiled but not clustered by the monthly job.
CONTRACT = Dimension("contract", (), 0, DESCRIPTORS)

CLUSTERED_DIMENSIONS = (CPX, USAGE, ALL)
LABELS = tuple(d.label for d in CLUSTERED_DIMENSIONS)


def dimension(name: str) -> Dimension:
    for d in (*CLUSTERED_DIMENSIONS, CONTRACT):
        if d.name == name:
            return d
    raise ValueError(f"unknown dimension {name!r}")
