"""Column-level encryption of personally identifiable information (PII) in the private register."""

from pyspark.sql import DataFrame

from tallyhouse.functions.crypto import decrypt, encrypt, secret_key

# Maps each PII column to its encrypted token column.
TOKEN_COLUMNS = {
    "national_id": "id_token",
    "full_name": "name_token",
    "phone": "phone_token",
    "father_name": "father_token",
    "birth_date": "birth_token",
    "issue_place": "place_token",
    "exchange_code": "code_token",
}


def encrypt_pii(register: DataFrame, key: bytes) -> DataFrame:
    """Replace the PII columns with encrypted token columns."""
    secret = secret_key(register.sparkSession, key)
    encrypted_columns = {
        token_col: encrypt(pii_col, secret)
        for pii_col, token_col in TOKEN_COLUMNS.items()
    }
    return register.withColumns(encrypted_columns).drop(*TOKEN_COLUMNS)


def decrypt_pii(encrypted_register: DataFrame, key: bytes) -> DataFrame:
    """Add the decrypted PII columns. Values are null if the key is wrong or the token was tampered with."""
    secret = secret_key(encrypted_register.sparkSession, key)
    return encrypted_register.withColumns(
        {
            pii_col: decrypt(token_col, secret)
            for pii_col, token_col in TOKEN_COLUMNS.items()
        }
    )
