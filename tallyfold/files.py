"""Utilities for small files and directories on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """File operations for markers and configuration. Data goes through Spark's readers and writers."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def folders_in(self, path: str) -> list[str]:
        """Return the sorted names of the directories directly under ``path``, or ``[]`` if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in fs.listStatus(hadoop_path)
            if entry.isDirectory()
        )

    def names_in(self, path: str) -> list[str]:
        """Return the sorted names of all entries directly under the directory ``path``."""
        fs, hadoop_path = self._locate(path)
        return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))

    def write_text(self, path: str, text: str = "") -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create or overwrite a file, so readers never see a partial write."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        self.write_text(temp_path, text)
        self.publish(temp_path, path)

    def publish(self, temp_path: str, path: str) -> None:
        """Atomically rename the fully written file ``temp_path`` to ``path``, overwriting any existing file."""
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        fs, hadoop_path = self._locate(path)
        context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._conf)
        context.rename(self._hadoop.Path(temp_path), hadoop_path, options)

    def move(self, source: str, destination: str) -> None:
        fs, hadoop_path = self._locate(source)
        if not fs.rename(hadoop_path, self._hadoop.Path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def new_scratch(self, parent: str) -> "Scratch":
        """Create a uniquely named temporary directory under ``parent``."""
        path = f"{parent}/{uuid4().hex}"
        self.make_folder(path)
        return Scratch(path, *self._locate(path))


class Scratch:
    """A temporary directory created by this run. These are the only paths the library deletes."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self._system = fs
        self._located = hadoop_path

    def discard(self) -> None:
        self._system.delete(self._located, True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()
