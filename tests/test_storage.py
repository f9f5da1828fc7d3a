import pytest

from tallyward.storage import TaskFileSystem


def test_failed_write_preserves_existing_file_and_retry_overwrites_it(tmp_path):
    def failing_chunks():
        yield b"half"
        raise OSError("stopped")

    target = tmp_path / "archive"
    TaskFileSystem().put_all(target.as_uri(), [b"first ", b"attempt"])
    with pytest.raises(OSError, match="stopped"):
        TaskFileSystem().put_all(target.as_uri(), failing_chunks())
    assert target.read_bytes() == b"first attempt"
    TaskFileSystem().put_all(target.as_uri(), [b"retry"])
    assert target.read_bytes() == b"retry"
