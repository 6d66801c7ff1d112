"""LLM-as-a-judge ratings of generated answers, and root cause analysis of low ratings."""
