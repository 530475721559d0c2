"""Files in any store, opened by tasks on executors with the cluster's own settings.

Python tasks can't use Hadoop's file systems, so they open files with PyArrow's.
Endpoints, keys and regions that the cluster sets for Hadoop are handed to them.
HTTP and HTTPS addresses can be read too.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from email.utils import parsedate_to_datetime
from typing import BinaryIO, NamedTuple

from pyspark.sql import SparkSession

_S3 = {"access.key": "access_key", "secret.key": "secret_key", "session.token": "session_token",
       "endpoint": "endpoint_override", "endpoint.region": "region"}


class Entry(NamedTuple):
    """What a store says about one file."""

    size: int | None
    modified: dt.datetime | None  # UTC, without a zone
    etag: str | None = None


class Stores:
    """Opens files by address, as ``settings`` (Hadoop's ``fs.s3a`` properties) say."""

    def __init__(self, settings: dict[str, str] | None = None):
        self.settings = settings or {}

    @classmethod
    def of(cls, spark: SparkSession) -> Stores:
        """With the settings of the session's cluster."""
        conf = spark.sparkContext._jsc.hadoopConfiguration().getPropsWithPrefix("fs.s3a.")
        return cls({name: conf[name] for name in conf})

    def filesystem(self, uri: str):
        """PyArrow's file system for an address, and the path in it."""
        from pyarrow import fs as pafs

        scheme, _, path = uri.rpartition(":") if uri.startswith("file:") else uri.partition("://")
        if scheme == "file" or not path:
            return pafs.LocalFileSystem(), "/" + path.lstrip("/") if path else uri
        if scheme not in ("s3a", "s3n", "s3"):
            return pafs.FileSystem.from_uri(uri)
        bucket = f"bucket.{path.partition('/')[0]}."  # a bucket's own settings come first
        known = {k: self.settings.get(bucket + k) or self.settings.get(k) for k in (*_S3, "path.style.access", "connection.ssl.enabled")}
        options = {name: known[k] for k, name in _S3.items() if known[k]}
        if known["endpoint"]:
            options["force_virtual_addressing"] = known["path.style.access"] != "true"
        return pafs.S3FileSystem(scheme="http" if known["connection.ssl.enabled"] == "false" else "https", **options), path

    def look(self, uri: str) -> Entry | None:
        """Size and version of a file as its store reports them, or None if there is no such file."""
        if uri.startswith(("http://", "https://")):
            try:
                with urllib.request.urlopen(urllib.request.Request(uri, method="HEAD"), timeout=60) as answer:
                    size, changed = answer.headers.get("Content-Length"), answer.headers.get("Last-Modified")
                    changed = changed and parsedate_to_datetime(changed).astimezone(dt.timezone.utc).replace(tzinfo=None)
                    return Entry(None if size is None else int(size), changed or None, answer.headers.get("ETag"))
            except urllib.error.HTTPError as e:
                if e.code in (403, 404, 410):
                    return None
                raise
        from pyarrow import fs as pafs

        filesystem, path = self.filesystem(uri)
        info = filesystem.get_file_info(path)
        if info.type != pafs.FileType.File:
            return None
        return Entry(info.size, info.mtime and info.mtime.astimezone(dt.timezone.utc).replace(tzinfo=None))

    def open(self, uri: str) -> BinaryIO:
        """A file's bytes as a stream, from its beginning."""
        if uri.startswith(("http://", "https://")):
            return urllib.request.urlopen(uri, timeout=60)
        filesystem, path = self.filesystem(uri)
        return filesystem.open_input_stream(path)
