import pytest

from tests.llm.corpus import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    labels = [{"doc_id": n, "quality": n % 2} for n in (0, 1, 9, 10, 100, 101, 101)]
    labels += [{"doc_id": 101, "quality": 0}, {"doc_id": 102}, {"quality": 1}]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=make_edge_case_documents(),
        labels=labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("nothing"))


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
