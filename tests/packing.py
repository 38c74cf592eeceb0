"""Build ZIP and tar archives in memory from (path, bytes) pairs. A trailing slash marks a directory."""

import io
import tarfile
import warnings
import zipfile

MEMBER_TIME = (2020, 1, 2, 3, 4, 6)
MEMBER_EPOCH = 1_577_934_246


def zip_bytes(*members, method=zipfile.ZIP_DEFLATED, encrypted=()):
    """Return a ZIP archive as bytes. Members in ``encrypted`` get the encryption flag but are not actually encrypted."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for path, content in members:
            info = zipfile.ZipInfo(path, MEMBER_TIME)
            archive.writestr(info, content, method)
            info.flag_bits |= path in encrypted
    return buffer.getvalue()


def tar_bytes(*members, mode="w"):
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode=mode) as archive:
        for path, content in members:
            info = tarfile.TarInfo(path)
            info.size, info.mtime = len(content), MEMBER_EPOCH
            info.type = tarfile.DIRTYPE if path.endswith("/") else tarfile.REGTYPE
            archive.addfile(info, io.BytesIO(content))
    return buffer.getvalue()
