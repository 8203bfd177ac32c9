"""Discovery, parsing, validation and profiling of dumps before they are loaded."""
