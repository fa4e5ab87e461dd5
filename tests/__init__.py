"""Test suite for feedwright."""
