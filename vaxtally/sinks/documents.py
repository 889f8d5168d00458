"""Named document collections, one document per row, stored in a directory or in MongoDB.

Executors write the documents in parallel. Errors propagate to the caller. There is no transaction
across writes, so a caller that performs several must be able to retry all of them.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vaxtally.workspace import scratch_path

COMPRESSION_THRESHOLD = 100_000
DOCUMENTS_PER_FILE = 1_000_000


class DocumentStore(ABC):
    """Base class for document stores. A collection may hold documents with different schemas."""

    @abstractmethod
    def write(self, collection: str, documents: DataFrame, mode: str) -> None:
        """Save documents with Spark's save mode ``overwrite`` or ``append``."""

    @abstractmethod
    def read(
        self, spark: SparkSession, collection: str, schema: StructType | str
    ) -> DataFrame:
        """Read a collection in no guaranteed order. Missing fields are null."""

    def replace(self, collection: str, documents: DataFrame) -> None:
        """Overwrite a collection with ``documents``.

        Existing data is deleted before ``documents`` is evaluated, so materialize the DataFrame
        first if its evaluation can fail.
        """
        self.write(collection, documents, "overwrite")

    def append(self, collection: str, documents: DataFrame) -> None:
        """Append documents to a collection, regardless of the existing documents' schemas."""
        self.write(collection, documents, "append")

    def replace_each(self, collections: Mapping[str, DataFrame]) -> None:
        """Overwrite several collections sequentially."""
        for collection, documents in collections.items():
            self.replace(collection, documents)


@dataclass(frozen=True)
class JsonLinesStore(DocumentStore):
    """Document store with one JSON Lines subdirectory per collection. Null fields are written out.

    Every line repeats the field names, so set ``compressed`` to gzip large collections. Gzip files
    are not splittable, so each is limited to ``DOCUMENTS_PER_FILE`` documents. Reads handle both
    compressed and uncompressed files, even within one collection.
    """

    folder: str
    compressed: bool = False

    def write(self, collection: str, documents: DataFrame, mode: str) -> None:
        writer = documents.write
        if self.compressed:
            writer = writer.options(
                compression="gzip", maxRecordsPerFile=DOCUMENTS_PER_FILE
            )
            writer = writer.option("zlib.compress.level", "BEST_SPEED")
        writer.json(self._path(collection), mode=mode, ignoreNullFields=False)

    def read(
        self, spark: SparkSession, collection: str, schema: StructType | str
    ) -> DataFrame:
        return spark.read.json(self._path(collection), schema=schema, mode="FAILFAST")

    def _path(self, collection: str) -> str:
        if not re.fullmatch(r"[A-Za-z][\w-]*", collection):
            raise ValueError(f"{collection!r} is not a collection name")
        return f"{self.folder}/{collection}"


@dataclass(frozen=True)
class MongoStore(DocumentStore):
    """Document store backed by MongoDB. Requires the MongoDB Spark connector, version 10 or later.

    ``uri`` holds the address and any credentials, so it is excluded from ``repr``.
    """

    uri: str = field(repr=False)
    database: str

    URI_SETTING = "spark.mongodb.write.connection.uri"
    DATABASE_SETTING = "spark.mongodb.write.database"

    @classmethod
    def from_session(cls, spark: SparkSession) -> "MongoStore | None":
        """Create a store from the session's connector config, or return ``None`` if it is unset."""
        uri = spark.conf.get(cls.URI_SETTING, None)
        database = spark.conf.get(cls.DATABASE_SETTING, None)
        if bool(uri) != bool(database):
            raise ValueError(
                f"Set both {cls.URI_SETTING} and {cls.DATABASE_SETTING}, or neither"
            )
        return cls(uri, database) if uri else None

    def write(self, collection: str, documents: DataFrame, mode: str) -> None:
        documents.write.save(format="mongodb", mode=mode, **self._options(collection))

    def read(
        self, spark: SparkSession, collection: str, schema: StructType | str
    ) -> DataFrame:
        return spark.read.load(
            format="mongodb", schema=schema, **self._options(collection)
        )

    def _options(self, collection: str) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": collection,
        }


Target = DocumentStore | str | None


def open_store(
    spark: SparkSession, target: Target, documents: int = 0
) -> DocumentStore:
    """Resolve ``target`` (a store, a directory, or ``None`` for scratch space) to a store.

    The last two use compression if the expected ``documents`` count per write exceeds
    ``COMPRESSION_THRESHOLD``.
    """
    if isinstance(target, DocumentStore):
        return target
    return JsonLinesStore(
        target or scratch_path(spark, "collections"), documents > COMPRESSION_THRESHOLD
    )
