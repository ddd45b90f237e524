"""Column names and schemas for the pump tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRAIN, TEST = "train", "test"
SPLITS = (TRAIN, TEST)
# Out-of-fold scores for training samples are stored under a separate split name.
VAL = "val"

# A sample is one logger file. File names are only unique within a split.
SAMPLE_KEY = ("split", "sample_id")
RUN_KEY = ("family", "run")

CHANNELS = (
    "engine_speed",
    "oil_pump_speed",
    "pumping_pressure",
    "oil_temp",
    "flow_gear",
    "distribution_pressure",
    "displacement_current",
)
MEASURES = ("work_time", *CHANNELS)
SWITCHES = ("low_pressure", "high_pressure", "forward_pump", "reverse_pump")

# Logger file header for each sensor column, in the loggers' standard column order.
SENSOR_HEADERS = {
    "work_time": "活塞工作时长",
    "engine_speed": "发动机转速",
    "oil_pump_speed": "油泵转速",
    "pumping_pressure": "泵送压力",
    "oil_temp": "液压油温",
    "flow_gear": "流量档位",
    "distribution_pressure": "分配压力",
    "displacement_current": "排量电流",
    "low_pressure": "低压开关",
    "high_pressure": "高压开关",
    "forward_pump": "正泵",
    "reverse_pump": "反泵",
    "device_type": "设备类型",
}
# Header of the sample ID column in imported and exported CSV files.
SAMPLE_ID_HEADER = "sample_file_name"

# Known truck types. Each type's index is its device code.
DEVICE_TYPES = ("ZV573", "ZVfd4", "ZVa9c", "ZV63d", "ZVa78", "ZVe44", "ZV252")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SENSOR_TYPES: dict[str, DataType] = {
    **dict.fromkeys(MEASURES, DoubleType()),
    **dict.fromkeys(SWITCHES, IntegerType()),
    "device_type": StringType(),
}
_KEY_TYPES = dict.fromkeys(SAMPLE_KEY, StringType())

READINGS = build_schema(**_KEY_TYPES, row_pos=LongType(), **SENSOR_TYPES)
LOGGED_READINGS = StructType([*READINGS, StructField("logged_at", TimestampNTZType())])
SAMPLE_FILES = build_schema(
    file_name=StringType(),
    split=StringType(),
    modified_at=TimestampNTZType(),
    content=StringType(),
)
LABELS = build_schema(sample_id=StringType(), label=IntegerType())
FEATURES = build_schema(
    **_KEY_TYPES,
    work_time=DoubleType(),
    num_samples=LongType(),
    device_type=IntegerType(),
    **{
        f"{statistic}_{channel}": LongType() if statistic == "nuni" else DoubleType()
        for channel in CHANNELS
        for statistic in ("min", "max", "mean", "nuni")
    },
    **dict.fromkeys(SWITCHES, IntegerType()),
)
LABELLED_FEATURES = StructType([*FEATURES, LABELS["label"]])
SCORES = build_schema(
    family=StringType(),
    run=IntegerType(),
    **_KEY_TYPES,
    fold=IntegerType(),
    score=DoubleType(),
)
DELIVERY_SCORES = build_schema(**_KEY_TYPES, num_samples=LongType(), score=DoubleType())
DECISIONS = build_schema(
    sample_id=StringType(), blend=DoubleType(), label=IntegerType()
)
