"""File I/O from inside Python tasks, used for workbooks because Spark has no data source for them."""

import posixpath
import re
import uuid
from urllib.parse import quote

from pyarrow import fs

from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

_HADOOP_PATH = re.compile(
    r"(?P<scheme>\w+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, fs_path = _HADOOP_PATH.fullmatch(path).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), fs_path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(fs_path)}"
    )


def list_folder(path: str) -> list[fs.FileInfo]:
    """Return a folder's entries, including empty files, or an empty list if it does not exist."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))


def read_file(path: str) -> bytes:
    """Return the contents of a file."""
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_stream(fs_path, compression=None) as stream:
        return stream.read()


def write_file(path: str, content: bytes) -> None:
    """Write a file atomically, so that a failed or retried task never leaves a partial file at ``path``."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder = posixpath.dirname(fs_path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, fs_path)
