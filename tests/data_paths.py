import os


def data_dir(name: str) -> str:
    """A table folder under the test data root given by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
