"""Inject a failure at a chosen point in a job to simulate a node crash."""

from contextlib import contextmanager
from unittest import mock

import pytest

from tripmart.sources.tables import PublishedFolders


@contextmanager
def stopped_at_publish(root_ending="", after=False):
    """Inject and expect a failure when publishing to a root that ends with `root_ending`.

    The failure is raised just before the publish, or just after it if `after` is true.
    """
    original_publish = PublishedFolders.publish

    def publish_or_fail(table, *args, **kwargs):
        is_target = table.root.endswith(root_ending)
        if after or not is_target:
            original_publish(table, *args, **kwargs)
        if is_target:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(PublishedFolders, "publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
