"""Readers and writers: warehouse tables, raw text logs, the message stream and the serving store."""
