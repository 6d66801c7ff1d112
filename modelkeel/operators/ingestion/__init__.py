"""Parse raw inference logs and application spans into typed tables."""
