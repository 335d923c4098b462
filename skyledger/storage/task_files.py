"""File access from executor tasks, where Python workers cannot use Hadoop's JVM classes."""

import os

from pyarrow import fs

from skyledger.session import register_module_by_value

register_module_by_value(__name__)

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class TaskFileSystemResolver:
    """Resolves Hadoop-style paths with Arrow, caching one client per bucket or cluster."""

    def __init__(self) -> None:
        self._stores: dict[str, tuple[fs.FileSystem, str]] = {}

    def resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system for ``path`` and the corresponding path within it."""
        if path.startswith("file:"):
            return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
        scheme, separator, remainder = path.partition("://")
        if not separator:
            return fs.LocalFileSystem(), os.path.abspath(path)
        authority, _, relative_path = remainder.partition("/")
        root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root_uri not in self._stores:
            self._stores[root_uri] = fs.FileSystem.from_uri(root_uri)
        file_system, base_path = self._stores[root_uri]
        return file_system, f"{base_path.rstrip('/')}/{relative_path}"
