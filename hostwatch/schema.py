"""Table schemas, the model's feature list and the fixed settings shared by every job.

Every table is read with a declared ``StructType``; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six model features, in the order that also breaks ranking ties.
FEATURES: tuple[str, ...] = (
    "cpu_percent",
    "memory_percent",
    "disk_percent",
    "net_sent_delta_mb",
    "net_recv_delta_mb",
    "uptime_seconds",
)

# z-score column names, one per feature, in feature order.
ZSCORE_COLUMNS: dict[str, str] = {
    "cpu_percent": "cpu_zscore",
    "memory_percent": "memory_zscore",
    "disk_percent": "disk_zscore",
    "net_sent_delta_mb": "net_sent_zscore",
    "net_recv_delta_mb": "net_recv_zscore",
    "uptime_seconds": "uptime_zscore",
}

# Feature labels used in driver phrases and explanations.
DRIVER_LABELS: dict[str, str] = {
    "cpu_percent": "CPU usage",
    "memory_percent": "Memory usage",
    "disk_percent": "Disk usage",
    "net_sent_delta_mb": "Network sent",
    "net_recv_delta_mb": "Network received",
    "uptime_seconds": "System uptime",
}

# Metric labels used in long-format series and charts.
METRIC_LABELS: dict[str, str] = {
    "cpu_percent": "CPU Usage (%)",
    "memory_percent": "Memory Usage (%)",
    "disk_percent": "Disk Usage (%)",
    "net_sent_delta_mb": "Network Sent (MB)",
    "net_recv_delta_mb": "Network Received (MB)",
    "uptime_seconds": "Uptime (Seconds)",
}

# Health thresholds (percent): a latest reading at or above any of them is a warning.
CPU_WARNING = 80.0
MEMORY_WARNING = 80.0
DISK_WARNING = 85.0

# Collection gap limit in minutes (strictly above is a gap).
GAP_LIMIT_MINUTES = 10.0

# Anomaly strength cuts on the shifted anomaly score.
STRONG_CUT = 0.09
MODERATE_CUT = 0.05

# A feature is a driver when |z| reaches this; explanations name at most this many drivers.
DRIVER_Z = 2.0
MAX_EXPLAINED_DRIVERS = 3

# Quantiles used by quantile-based severity and outlier trimming.
SEVERE_QUANTILE = 0.90
MODERATE_QUANTILE = 0.70
OUTLIER_QUANTILE = 0.995

# Isolation forest defaults.
N_ESTIMATORS = 200
MAX_SAMPLE_SIZE = 256
CONTAMINATION = 0.02
SEED = 42
MODEL_NAME = "IsolationForest"

BYTES_PER_MIB = 1048576.0


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def _fields(spec: str) -> T.StructType:
    """A schema from ``"name type, ..."`` with the simple types above.

    Built in Python so the module also imports inside Python workers, where no JVM is reachable.
    """
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


METRICS_STORED = _fields(
    "id bigint, host string, timestamp string, cpu_percent double, memory_percent double, "
    "disk_percent double, net_sent_total_mb double, net_recv_total_mb double, "
    "net_sent_delta_mb double, net_recv_delta_mb double, uptime_seconds double"
)

METRICS_TYPED = _fields(
    "id bigint, host string, timestamp timestamp_ntz, cpu_percent double, memory_percent double, "
    "disk_percent double, net_sent_total_mb double, net_recv_total_mb double, "
    "net_sent_delta_mb double, net_recv_delta_mb double, uptime_seconds double"
)

METRICS_TABLE = _fields(
    "id bigint, host string, timestamp timestamp_ntz, cpu_percent double, memory_percent double, "
    "disk_percent double, net_sent_total_mb double, net_recv_total_mb double, "
    "net_sent_delta_mb double, net_recv_delta_mb double, uptime_seconds double, day date"
)

RAW_READINGS = _fields(
    "id bigint, host string, timestamp timestamp_ntz, cpu_percent double, memory_percent double, "
    "disk_percent double, bytes_sent bigint, bytes_recv bigint, boot_time timestamp_ntz"
)

RESULT_COLUMNS: tuple[str, ...] = (
    "id", "host", "timestamp",
    *FEATURES,
    "anomaly_score", "is_anomaly",
    *ZSCORE_COLUMNS.values(),
    "top_driver", "driver_count", "explanation", "anomaly_strength",
)

RESULTS_STORED = _fields(
    "id bigint, host string, timestamp string, cpu_percent double, memory_percent double, "
    "disk_percent double, net_sent_delta_mb double, net_recv_delta_mb double, uptime_seconds double, "
    "anomaly_score double, is_anomaly int, cpu_zscore double, memory_zscore double, disk_zscore double, "
    "net_sent_zscore double, net_recv_zscore double, uptime_zscore double, top_driver string, "
    "driver_count int, explanation string, anomaly_strength string"
)

RESULTS_TYPED = _fields(
    "id bigint, host string, timestamp timestamp_ntz, cpu_percent double, memory_percent double, "
    "disk_percent double, net_sent_delta_mb double, net_recv_delta_mb double, uptime_seconds double, "
    "anomaly_score double, is_anomaly int, cpu_zscore double, memory_zscore double, disk_zscore double, "
    "net_sent_zscore double, net_recv_zscore double, uptime_zscore double, top_driver string, "
    "driver_count int, explanation string, anomaly_strength string"
)

TRAINING_RUNS_STORED = _fields(
    "run_id bigint, trained_at string, model_name string, raw_rows bigint, cleaned_rows bigint, "
    "removed_rows bigint, anomalies_detected bigint, contamination double, score_min double, "
    "score_max double, features_used string, top_anomaly_driver string, notes string"
)

TRAINING_RUNS_TYPED = _fields(
    "run_id bigint, trained_at timestamp_ntz, model_name string, raw_rows bigint, cleaned_rows bigint, "
    "removed_rows bigint, anomalies_detected bigint, contamination double, score_min double, "
    "score_max double, features_used array<string>, top_anomaly_driver string, notes string"
)

SCALER = _fields("position int, feature string, mean double, scale double")

FOREST_NODES = _fields(
    "tree int, node int, depth int, size int, feature int, threshold double"
)

MODEL_PARAMS = _fields(
    "n_estimators int, sample_size int, contamination double, seed bigint, offset double"
)

STORED_SCHEMAS: dict[str, T.StructType] = {
    "raw_readings": RAW_READINGS,
    "metrics": METRICS_STORED,
    "anomaly_results": RESULTS_STORED,
    "training_runs": TRAINING_RUNS_STORED,
    "scaler_params": SCALER,
    "forest_nodes": FOREST_NODES,
    "model_params": MODEL_PARAMS,
}
