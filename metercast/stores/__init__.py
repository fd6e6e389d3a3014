"""Groups of output tables shared by batch and streaming jobs.

Each step writes its result to one table first, then derives the other tables from that write, all
under the same idempotency token. Retrying after a crash completes the step with the same result.
"""
