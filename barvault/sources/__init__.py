"""Readers of the raw inputs: archive manifests, member lines, metafiles, listings."""
