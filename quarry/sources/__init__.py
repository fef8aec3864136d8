"""Readers, validators and writers for the raw inputs and the text reports."""
