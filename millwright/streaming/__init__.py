"""Structured Streaming jobs that keep warehouse tables up to date as raw rows arrive.

Manually maintained logs can arrive weeks late or be sent twice, so no job uses a watermark. Each row is counted
exactly once however late it arrives, and results do not depend on batch boundaries or arrival order.
"""
