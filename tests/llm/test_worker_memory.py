"""What a worker keeps between tasks."""

from starmart.llm.worker_memory import kept, release


def test_one_object_is_kept_until_another_or_none_is_needed():
    made = []
    make = lambda name: lambda: made.append(name) or name
    assert [kept("a", make("a")), kept("a", make("a")), kept("b", make("b")), kept("a", make("a"))] == ["a", "a", "b", "a"]
    release()
    assert kept("a", make("a")) == "a" and made == ["a", "b", "a", "a"]
