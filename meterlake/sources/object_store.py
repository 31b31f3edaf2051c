"""S3-compatible storage for the lake. Requires Hadoop's ``hadoop-aws`` package on the classpath."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from meterlake.sources.lake import Lake


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for a bucket with a custom endpoint, given as ``host:port`` or a URL.

    A URL's scheme determines whether TLS is used; otherwise ``use_tls`` does. If no keys are given,
    Hadoop's default credential providers apply.
    """

    bucket: str
    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    use_tls: bool = True
    region: str = "us-east-1"

    def __post_init__(self) -> None:
        if (self.access_key is None) != (self.secret_key is None):
            raise ValueError("Give both the access key and the secret key, or neither.")

    def hadoop_settings(self) -> dict[str, str]:
        """Return per-bucket S3A settings, so that other buckets are unaffected."""
        scheme, _, address = self.endpoint.rpartition("://")
        ssl_enabled = scheme == "https" if scheme else self.use_tls
        settings = {
            "endpoint": address,
            "endpoint.region": self.region,
            "path.style.access": "true",
            "connection.ssl.enabled": str(ssl_enabled).lower(),
            "access.key": self.access_key,
            "secret.key": self.secret_key,
        }
        prefix = f"fs.s3a.bucket.{self.bucket}"
        return {
            f"{prefix}.{name}": value
            for name, value in settings.items()
            if value is not None
        }

    def lake(self, spark: SparkSession, prefix: str = "") -> Lake:
        """Configure the session to access the bucket and return the lake rooted at ``prefix``."""
        for name, value in self.hadoop_settings().items():
            spark.conf.set(name, value)
        return Lake(spark, f"s3a://{self.bucket}/{prefix.strip('/')}")
