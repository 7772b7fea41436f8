"""Persist a manifest alongside its dataset so that later versions can be derived and compared."""

import json

from pyspark.sql import SparkSession

from flightfold.llm.merkle import Forest, Manifest
from flightfold.storage.paths import SharedPath, escape_glob

_SETTINGS_FILE = "manifest.json"
_FORESTS = ("sources", "top")
_TABLES = ("leaves", "nodes")


def write_manifest(manifest: Manifest, path: str) -> None:
    """Write the trees as Parquet to a new directory, then the settings file as a completion marker."""
    forests = {name: getattr(manifest, name) for name in _FORESTS}
    for name, forest in forests.items():
        for table in _TABLES:
            getattr(forest, table).write.parquet(f"{path}/{name}/{table}")
    settings = {
        name: dict(height=forest.height, fan_out=forest.fan_out)
        for name, forest in forests.items()
    }
    settings_file = SharedPath(manifest.top.nodes.sparkSession, path) / _SETTINGS_FILE
    settings_file.create(json.dumps(settings | {"fields": list(manifest.fields)}))


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    settings = json.loads((SharedPath(spark, path) / _SETTINGS_FILE).read_text())

    def read_forest(name: str) -> Forest:
        tables = (
            spark.read.parquet(escape_glob(f"{path}/{name}/{table}"))
            for table in _TABLES
        )
        return Forest(*tables, **settings[name])

    return Manifest(*map(read_forest, _FORESTS), tuple(settings["fields"]))
