"""Input helpers shared by the query modules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.operators import blending
from sensorlens.operators.encoding import entity_key
from sensorlens.operators.features import sample_attributes, sample_features
from sensorlens.operators.labels import attach_labels
from sensorlens.recipe import ENSEMBLE
from sensorlens.schema import SAMPLE_KEY, TEST
from sensorlens.session import materialize, new_scratch_path
from sensorlens.sources.direct_files import unpack_files
from sensorlens.sources.sample_files import Folders, split_folders
from sensorlens.sources.tables import PumpTables


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.where(F.col("split") == split)


def delivery_folders(tables: PumpTables) -> Folders:
    """Unpack the new delivery into one folder per split and return the folders."""
    folders = split_folders(new_scratch_path(tables.spark, "delivery"))
    unpack_files(tables.files, folders)
    return folders


def sample_entities(tables: PumpTables) -> DataFrame:
    """Return each sample with its entity (machine) key."""
    return sample_attributes(tables.readings).select(*SAMPLE_KEY, entity_key())


def training_samples(tables: PumpTables) -> DataFrame:
    """Materialize the features of the labelled train samples and all test samples."""
    return materialize(attach_labels(sample_features(tables.readings), tables.labels))


def get_test_decisions(tables: PumpTables) -> DataFrame:
    """Return the family scores, blend and predicted label of each fully scored test sample."""
    return blending.with_predicted_label(
        blending.blend(filter_split(tables.scores, TEST), ENSEMBLE), ENSEMBLE
    )
