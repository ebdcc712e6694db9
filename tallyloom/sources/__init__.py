"""Readers for landed exports, raw export files, the record store and the catalogue."""
