"""Data-quality checks that explain rejected rows and detect drift in the feeds."""
