import pytest

from tests.llm.corpora import DOCS_WITH_INVALID_IDS, write_corpus


@pytest.fixture(scope="session")
def corpora(tmp_path_factory, sample_dir) -> dict[str, str]:
    """Return corpus directories by name: the sample, an edge-case corpus and an empty one."""
    labels = {doc_id: int(doc_id not in (14, 15, 19)) for doc_id in range(1, 20)} | {
        3: None
    }
    return {
        "sample": sample_dir,
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd"), DOCS_WITH_INVALID_IDS, labels
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), [], {}),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request, corpora) -> str:
    return corpora[request.param]
