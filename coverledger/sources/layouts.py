"""Field-to-column mappings for the seven sales sheets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from coverledger import schemas
from coverledger.functions.text import INVALID_TAB_NAME_CHARS, MAX_TAB_NAME_LENGTH

# Fields read from cells. A sale's line of business is derived from its sheet.
CELL_FIELDS = tuple(name for name in schemas.SALE if name != "line")

# Number of leading rows to search for the header, since banner rows may precede it.
HEADER_SEARCH_ROWS = 5


@dataclass(frozen=True)
class SheetLayout:
    """The layout of one type of sales sheet.

    ``fields`` maps either every field to a zero-based column index, or every field to its header in the first row.
    With ``header_words``, the header is the first leading row that contains a keyword from each group; otherwise,
    or if no row matches, it is ``header_row``. A ``strict`` sheet is rejected if a field is missing, and
    ``needs_first_cell`` skips rows whose first cell is empty.
    """

    sheet: str
    line: str
    fields: Mapping[str, int] | Mapping[str, str]
    header_words: tuple[tuple[str, ...], ...] = ()
    header_row: int = 0
    strict: bool = False
    needs_first_cell: bool = False

    @property
    def is_positional(self) -> bool:
        """Whether fields are mapped by column index rather than by header."""
        return all(isinstance(column_ref, int) for column_ref in self.fields.values())

    def in_workbooks(self) -> SheetLayout:
        """Return a copy of this layout with the sheet name sanitized and truncated for xlsx."""
        sanitized_name = "".join(
            char for char in self.sheet if char not in INVALID_TAB_NAME_CHARS
        )
        return replace(self, sheet=sanitized_name[:MAX_TAB_NAME_LENGTH])


# Sheet names, line codes, column indexes and headers used in the branches' sales workbooks: health,
# motorbike, state health and social insurance, car, travel, product liability and risk.
SALES_LAYOUTS = (
    SheetLayout(
        "Sức khỏe",
        "BHSK",
        {
            "seq_no": 1,
            "insured_name": 2,
            "insured_dob": 3,
            "buyer_name": 9,
            "buyer_dob": 11,
            "plan": 16,
            "amount": 25,
            "paid_date": 26,
            "start_date": 27,
            "end_date": 28,
            "contract_no": 30,
            "seller_ref": 37,
            "customer_phone": 38,
            "provider": 43,
            "product": 44,
            "sale_channel": 45,
        },
        header_words=(("stt",), ("ngày", "người được")),
        header_row=2,
    ),
    SheetLayout(
        "Thông tin cấp Bảo hiểm xe máy",
        "BHXM",
        {
            "paid_date": 0,
            "plate": 2,
            "insured_name": 5,
            "amount": 9,
            "start_date": 11,
            "end_date": 12,
            "product": 17,
            "seller_ref": 18,
            "provider": 20,
            "sale_channel": 22,
            "contract_no": 23,
        },
        header_words=(("biển số xe", "khách hàng"),),
        header_row=1,
        needs_first_cell=True,
    ),
    SheetLayout(
        "BHYT/BHXH",
        "BHYT/BHXH",
        {
            "paid_date": "Ngày duyệt",
            "seller_ref": "Code sales",
            "product": "Sản phẩm",
            "provider": "Đối tác NBH",
            "amount": "Phí Bảo hiểm",
            "sale_channel": "Channel",
            "contract_no": "Mã tờ khai",
            "insured_name": "Họ tên NĐBH",
            "insured_dob": "Ngày sinh",
            "buyer_name": "Họ tên BMBH",
            "start_date": "Ngày bắt đầu",
            "end_date": "Ngày kết thúc",
            "seq_no": "STT",
            "buyer_dob": "Ngày sinh NMBH",
        },
    ),
    SheetLayout(
        "Bao hiem oto",
        "BHOTO",
        {
            "paid_date": "Ngày thanh toán",
            "seller_ref": "Code sale",
            "product": "Chương trình",
            "provider": "Đối tác nhà bảo hiểm",
            "amount": "Số tiền",
            "sale_channel": "Channel",
            "contract_no": "Số GCN",
            "insured_name": "Tên khách hàng",
            "start_date": "Ngày bắt đầu hiệu lực",
            "end_date": "Ngày kết thúc hiệu lực",
            "plate": "Biển số",
        },
        strict=True,
    ),
    SheetLayout(
        "Du lịch",
        "BHDL",
        {
            "paid_date": "Ngày thanh toán",
            "seller_ref": "Tên sale",
            "product": "Sản phẩm",
            "provider": "Đối tác nhà BH",
            "amount": "Phí bảo hiểm",
            "sale_channel": "Channel",
            "contract_no": "Số hợp đồng",
            "insured_name": "Họ Và Tên",
        },
        strict=True,
    ),
    SheetLayout(
        "Trách nhiệm sản phẩm",
        "TNDS",
        {
            "paid_date": "Ngày thanh toán",
            "seller_ref": "Code sale",
            "product": "Sản phẩm",
            "provider": "Nhà Bảo hiểm",
            "amount": "Phí Bảo hiểm",
            "sale_channel": "Channel",
        },
        strict=True,
    ),
    SheetLayout(
        "Bảo hiểm rủi ro",
        "BHRR",
        {
            "paid_date": "Ngày thanh toán",
            "seller_ref": "Code sale",
            "product": "Sản phẩm",
            "provider": "Đối tác nhà bảo hiểm",
            "amount": "Số tiền thanh toán",
            "sale_channel": "Channel",
            "contract_no": "Mã hợp đồng",
            "insured_name": "Tên khách hàng",
            "start_date": "Ngày bắt đầu",
            "end_date": "Ngày kết thúc",
        },
        strict=True,
    ),
)

WORKBOOK_LAYOUTS = tuple(layout.in_workbooks() for layout in SALES_LAYOUTS)
