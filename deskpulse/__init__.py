"""Service-desk ticket and SLA analytics on Spark.

``deskpulse.operators`` holds DataFrame-to-DataFrame operators, ``deskpulse.plans`` the jobs of
(session, data folder) built from them, ``deskpulse.streaming`` the change-feed streams, and
``deskpulse.functions`` the column helpers (business hours, time, text).
"""

__version__ = "0.1.0"
