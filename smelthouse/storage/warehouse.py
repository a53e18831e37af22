"""Warehouse layout: a root folder with one subfolder and one catalog namespace per layer."""

import threading
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from smelthouse.storage import catalog
from smelthouse.storage.files import Location
from smelthouse.storage.scratch import new_scratch_path, register_scratch_cleanup
from smelthouse.storage.table import Table

# The medallion layers, plus an audit layer for quality findings, quarantined rows and load logs.
LAYERS = ("bronze", "silver", "gold", "audit")


class Warehouse:
    """The tables under ``root``, exposed to SQL as ``<namespace_prefix><layer>.<table>``.

    Warehouses that share a catalog need different prefixes.
    """

    def __init__(self, spark: SparkSession, root: str, namespace_prefix: str = ""):
        self.spark = spark
        self.root = Location(spark, root).absolute().rstrip("/")
        self.namespace_prefix = namespace_prefix
        self._tables: dict[tuple[str, str], Table] = {}
        self._created_layers: set[str] = set()
        self._lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch warehouse whose namespaces are dropped along with its files."""
        warehouse = cls(
            spark, new_scratch_path(spark, "warehouse"), f"scratch_{uuid4().hex[:12]}_"
        )
        register_scratch_cleanup(spark, warehouse._drop_namespaces)
        return warehouse

    def namespace(self, layer: str) -> str:
        """Return the catalog namespace of a layer."""
        if layer not in LAYERS:
            raise ValueError(
                f"unknown layer {layer!r}; expected one of {', '.join(LAYERS)}"
            )
        return f"{self.namespace_prefix}{layer}"

    def create_namespaces(self, *layers: str) -> None:
        """Create any missing namespaces for the given layers, or for all layers by default."""
        with self._lock:
            for layer in set(layers or LAYERS) - self._created_layers:
                catalog.create_namespace(
                    self.spark, self.namespace(layer), f"{self.root}/{layer}"
                )
                self._created_layers.add(layer)

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table that may not exist yet, creating its namespace if needed."""
        self.create_namespaces(layer)
        table = Table(
            self.spark, f"{self.namespace(layer)}.{name}", f"{self.root}/{layer}/{name}"
        )
        return self._tables.setdefault((layer, name), table)

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the current rows of a table, including audit columns."""
        return self.table(layer, name).read()

    def stored_tables(self) -> dict[tuple[str, str], Table]:
        """Return all tables loaded by this or an earlier session, keyed by layer and name."""
        table_keys = [
            (layer, name)
            for layer in LAYERS
            for name in Location(self.spark, f"{self.root}/{layer}").children()
        ]
        return {
            key: self.table(*key) for key in table_keys if self.table(*key).exists()
        }

    def attach(self) -> None:
        """Register any stored tables that are missing from the catalog."""
        for table in self.stored_tables().values():
            if not self.spark.catalog.tableExists(table.name):
                table.register()

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside the tables that it writes."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _drop_namespaces(self) -> None:
        for layer in self._created_layers:
            catalog.drop_namespace(self.spark, self.namespace(layer))
